"""Streams over files that arrive piece by piece, in any order, with stops between."""

import random
from decimal import Decimal

import pytest

from cartwheel.session import list_dirs
from cartwheel.streaming import jobs
from cartwheel.streaming.changelog import committed_paths, current_versions
from tests.conftest import data_dir
from tests.plain_shop import current, money, raw


def expected_unpaid(orders, payments):
    tried = {}
    for p in payments.values():
        tried.setdefault(p["order_id"], []).append(p["status"])
    open_orders = {k: o for k, o in orders.items() if "succeeded" not in tried.get(k, [])}
    return sorted(((k, o["user_id"], money(o["total_amount"]), len(tried.get(k, []))) for k, o in open_orders.items()), key=str)


def unpaid(spark, root, home):
    return sorted((tuple(r) for r in jobs.stream_unpaid_orders(spark, root, home=home).collect()), key=str)


def land(spark, root, table, number, rows):
    """One more file of a table; its name says when it came."""
    text = ", ".join(f"{c} string" for c in rows[0])
    spark.createDataFrame([tuple(r.values()) for r in rows], text).coalesce(1).write.parquet(f"{root}/{table}.parquet/batch={number}")


@pytest.mark.parametrize("first", ["customer_orders", "payments"])
def test_either_stream_may_come_first(spark, scratch, first):
    tables = {t: raw("odd", t) for t in ("customer_orders", "payments")}
    second = next(t for t in tables if t != first)
    half = len(tables[first]) // 2
    land(spark, scratch, first, 0, tables[first][:half])
    land(spark, scratch, second, 0, tables[second][:5])
    unpaid(spark, scratch, f"{scratch}/home")
    land(spark, scratch, second, 1, tables[second][5:])
    unpaid(spark, scratch, f"{scratch}/home")
    land(spark, scratch, first, 1, tables[first][half:])
    want = expected_unpaid(current("odd", "customer_orders"), current("odd", "payments"))
    assert unpaid(spark, scratch, f"{scratch}/home") == want
    assert unpaid(spark, scratch, f"{scratch}/home") == want  # nothing new


def test_orders_come_back(spark, scratch):
    def order(key, total="5.00"):
        return {"order_id": key, "user_id": "U1", "total_amount": total}

    def payment(key, of, status="succeeded"):
        return {"payment_id": key, "order_id": of, "status": status}

    def now():
        return {r[0]: r[3] for r in unpaid(spark, scratch, f"{scratch}/home")}

    land(spark, scratch, "customer_orders", 0, [order("A"), order("B"), order("C", None)])
    land(spark, scratch, "payments", 0, [payment("1", "A"), payment("2", "B"), payment("3", "Z"), payment("4", None)])
    assert now() == {"C": 0}
    land(spark, scratch, "payments", 1, [payment("1", "C"), payment("2", "B", "refunded")])  # 1 moves, 2 is taken back
    assert now() == {"A": 0, "B": 1}
    land(spark, scratch, "customer_orders", 1, [order("Z"), order("A", "6.00")])
    assert now() == {"A": 0, "B": 1}


def test_merged_batches(spark, scratch):
    rows, rng, latest = [], random.Random(4), {}
    columns = list(raw("odd", "payments")[0])
    home = f"{scratch}/home"
    for number in range(11):
        batch = [dict.fromkeys(columns, f"{number}") | {"payment_id": f"P{rng.randint(0, 30)}", "amount": None} for _ in range(8)]
        land(spark, scratch, "payments", f"{number:02d}", batch)
        latest |= {r["payment_id"]: tuple(r.values()) for r in batch}
        before = current_versions(spark, home, "payment_id", "payment_id string") if number else None
        rows = before and before.count()
        got = jobs.stream_current_payments(spark, scratch, home=home, merge_every=3)
        assert sorted(map(tuple, got.collect())) == sorted(latest.values())
        assert before is None or before.count() == rows  # a reader that began before the merge
        assert len(committed_paths(spark, home)) <= 3
    assert len(list_dirs(spark, f"{home}/merged")) >= 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_payments_as_stored(spark, scratch, scale):
    got = jobs.stream_current_payments(spark, data_dir(scale), home=f"{scratch}/home").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(tuple(r.values())) for r in current(scale, "payments").values())


def test_files_that_land_together_are_read_by_name(spark, scratch):
    """The file written last has the first name."""
    for name, status in (("b", "succeeded"), ("a", "failed")):
        land(spark, scratch, "payments", name, [{"payment_id": "1", "order_id": "A", "status": status}])
    land(spark, scratch, "customer_orders", 0, [{"order_id": "A", "user_id": "U1", "total_amount": "1.00"}])
    assert unpaid(spark, scratch, f"{scratch}/home") == []


def test_folders_of_part_files_keep_their_own_state(spark, scratch):
    """Without a home of its own, a job keeps its state by the folder that it reads."""
    land(spark, scratch, "customer_orders", 0, [{"order_id": k, "user_id": "U1", "total_amount": "1.00"} for k in "AB"])
    land(spark, scratch, "payments", 0, [{"payment_id": "1", "order_id": "A", "status": "succeeded"}])
    assert unpaid(spark, scratch, None) == [("B", "U1", Decimal("1.00"), 0)]
