"""Forecasts, retention, joint purchases and the revenue bridge against plain Python."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from cartwheel.operators.forecast import clv_forecast
from cartwheel.plans import reporting
from tests.conftest import data_dir
from tests.plain_shop import current, date, money

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, scale):
    got = {r.user_id: r for r in reporting.clv_forecast(spark, data_dir(scale)).collect()}
    actual = dict.fromkeys(current(scale, "users"), Decimal("0.00"))
    for o in current(scale, "customer_orders").values():
        day, total = date(o["order_date"]), money(o["total_amount"])
        if o["user_id"] in actual and day and total is not None and "2024-05-27" <= str(day) <= "2024-08-24":
            actual[o["user_id"]] += total
    assert {u: r.actual_revenue for u, r in got.items()} == actual
    assert all(r.predicted_revenue >= 0 for r in got.values())
    mean = float(sum(actual.values())) / len(actual)
    error = math.fsum((r.predicted_revenue - float(actual[u])) ** 2 for u, r in got.items())
    assert math.sqrt(error / math.fsum((float(v) - mean) ** 2 for v in actual.values())) < 0.9


def test_forecast_ignores_later_orders(spark):
    users = spark.createDataFrame([(f"U{i}",) for i in range(50)], "user_id string")
    past = [(f"U{i % 50}", f"202{3 + i % 2}-0{1 + i % 5}-1{i % 9}", f"{i}.50") for i in range(400)]
    later = [(f"U{i % 7}", "2024-05-27", "9000.00") for i in range(30)] + [("U1", None, "1.00"), (None, "2024-01-01", "5.00"), ("U2", "2024-06-01", "x")]
    orders = "user_id string, order_date string, total_amount string"
    with_later = {r[0]: r[1] for r in clv_forecast(users, spark.createDataFrame(past + later, orders)).collect()}
    assert with_later == {r[0]: r[1] for r in clv_forecast(users, spark.createDataFrame(past, orders)).collect()}
    assert {r[1] for r in clv_forecast(users, spark.createDataFrame([], orders)).collect()} == {0.0}


@pytest.mark.parametrize("scale", SCALES)
def test_retention(spark, scale):
    signup = {u: date(r["signup_date"]) for u, r in current(scale, "users").items()}
    size = Counter(str(d)[:7] for d in signup.values() if d)
    buyers = defaultdict(set)
    for o in current(scale, "customer_orders").values():
        day, first = date(o["order_date"]), signup.get(o["user_id"])
        if day and first:
            buyers[str(first)[:7], (day.year - first.year) * 12 + day.month - first.month].add(o["user_id"])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reporting.cohort_retention(spark, data_dir(scale)).collect()}
    assert got == {k: (size[k[0]], len(v), len(v) / size[k[0]]) for k, v in buyers.items()}
    assert any(since < 0 for _, since in got)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_bridge(spark, scale):
    orders = current(scale, "customer_orders")
    month = {k: (str(date(o["order_date"]))[:7] if date(o["order_date"]) else None) for k, o in orders.items()}
    sums = defaultdict(lambda: [Decimal(0)] * 4)

    def add(order, place, amount):
        own = sums[month.get(order)]
        sums[month.get(order)] = [v + (amount or 0) * (i == place) for i, v in enumerate(own)]

    for k, o in orders.items():
        add(k, 1, money(o["discount_amount"]))
        add(k, 2, money(o["total_amount"]))
    for line in current(scale, "order_items").values():
        add(line["order_id"], 0, money(line["line_total"]))
    for p in current(scale, "payments").values():
        add(p["order_id"], 3, money(p["amount"]) if p["status"] == "succeeded" else None)
    got = {r[0]: tuple(r)[1:] for r in reporting.revenue_bridge(spark, data_dir(scale)).collect()}
    assert got == {m: (a, b, c - (a - b), c, d, c - d) for m, (a, b, c, d) in sums.items()}


def best_companions(baskets, k=5):
    holding, together = Counter(), defaultdict(Counter)
    for products in baskets:
        holding.update(products)
        for a, b in combinations(products, 2):
            together[a][b] += 1
            together[b][a] += 1
    rows = set()
    for a, others in together.items():
        rated = sorted((-n / (holding[a] + holding[b] - n), b, n) for b, n in others.items())
        rows |= {(a, i + 1, b, n, -s) for i, (s, b, n) in enumerate(rated[:k])}
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_cross_sell(spark, scale):
    known, baskets = current(scale, "products"), defaultdict(set)
    for line in current(scale, "order_items").values():
        if line["order_id"] is not None and line["product_id"] in known:
            baskets[line["order_id"]].add(line["product_id"])
    assert {tuple(r) for r in reporting.cross_sell(spark, data_dir(scale)).collect()} == best_companions(baskets.values())
