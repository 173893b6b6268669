"""What readers see after repeated loads and late files, and text kept whole.

All rows are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from cartwheel.operators.payments import refund_rate, retry_chains, unusual_buyers
from cartwheel.sources.uploads import split_records
from cartwheel.streaming import jobs


def test_later_file_wins_whatever_its_name_and_age(spark, scratch):
    kind = "payment_id string, order_id string, payment_date string, amount string, status string"

    def land(name, amount):
        spark.createDataFrame([("P1", "O1", "2024-01-02", amount, "succeeded")], kind).coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        folder = f"{scratch}/in/payments.parquet"
        os.makedirs(folder, exist_ok=True)
        os.link(f"{scratch}/{name}/{part}", f"{folder}/{name}.parquet")
        return f"{folder}/{name}.parquet"

    def collected():
        return [float(r.collected) for r in jobs.stream_daily_payments(spark, f"{scratch}/in", home=f"{scratch}/home").collect()]

    land("b", "5.00")
    assert collected() == [5.0]
    os.utime(land("a", "7.00"), (1_600_000_000, 1_600_000_000))
    assert collected() == [7.0]


def test_marker_characters_in_uploads_stay(spark):
    body = 'id,note\n1,a\ue000b\ue001c\ue002d\ue0020\n2,"x,\ue000"\n'
    got = spark.createDataFrame([(body,)], "body string").select(split_records(F.col("body"))).first()[0]
    assert got == [["id", "note"], ["1", "a\ue000b\ue001c\ue002d\ue0020"], ["2", "x,\ue000"]]


def test_retry_chains(spark):
    orders = spark.createDataFrame([("O1",), ("O2",), ("O3",)], "order_id string")
    payments = [
        ("P3", "O1", "2024-01-05", "succeeded"), ("P1", "O1", "2024-01-03", "failed"), ("P2", "O1", "2024-01-03", None),
        ("P4", "O1", "2024-01-06", "refunded"), ("P5", "O2", "bad", "failed"), ("P6", "O9", "2024-01-01", "succeeded"),
    ]
    df = spark.createDataFrame(payments, "payment_id string, order_id string, payment_date string, status string")
    got = sorted(map(tuple, retry_chains(orders, df).collect()))
    assert got == [
        ("O1", 3, ["P1", "P2", "P3"], ["failed", None, "succeeded"], True, 2),
        ("O2", 1, ["P5"], ["failed"], False, None),
    ]


def test_refund_rate(spark):
    payments = spark.createDataFrame(
        [("O1", "30.00", "succeeded"), ("O1", "10.00", "refunded"), ("O2", "8.00", "refunded"), ("O2", "9.00", "failed"), (None, "5.00", "refunded")],
        "order_id string, amount string, status string",
    )
    items = spark.createDataFrame([("O1", "A", "30.00"), ("O1", "B", "10.00"), ("O2", "A", "x"), ("O2", "C", "4.00")], "order_id string, product_id string, line_total string")
    products = spark.createDataFrame([("A",), ("B",)], "product_id string")
    got = sorted(map(tuple, refund_rate(payments, items, products).collect()))
    assert got == [("A", 30.0, 7.5, 0.25), ("B", 10.0, 2.5, 0.25)]


def test_unusual_buyers(spark):
    users = spark.createDataFrame([(f"U{i}", "vip" if i < 8 else None) for i in range(10)], "user_id string, segment string")
    bought = {"U0": 1, "U1": 1, "U2": 1, "U3": 2, "U7": 6, "U9": 1}
    orders = spark.createDataFrame([(u, i) for u, n in bought.items() for i in range(n)], "user_id string, n int")
    # vip counts are 0 0 0 1 1 1 2 6: quartiles 0 and 1, so the limit is 1 + 3.
    assert list(map(tuple, unusual_buyers(users, orders).collect())) == [("U7", "vip", 6, 4)]
