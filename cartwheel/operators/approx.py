"""Approximate per-month and per-product figures.

* Distinct buyers per month use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation: a fixed-size sketch per month,
  merged map-side, whatever the number of orders.
* Order value quantiles use ``percentile_approx`` (a mergeable quantile
  sketch) with a rank error of 1/20000.
* Hot products: per-product line counts are combined map-side (one partial
  row per product per task), so the exact shares cost no more than a sketch
  would; every share reported is exact, which is within any allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import parse as P

BUYERS_RSD = 0.01
QUANTILE_ACCURACY = 20000
HOT_SHARE = 0.01


def approx_buyers_by_month(orders: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    month = P.month(P.date("order_date"))
    return (
        orders.select(month.alias("order_month"), "user_id")
        .filter(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = orders.select(
        P.month(P.date("order_date")).alias("order_month"), P.money("total_amount").cast("double").alias("total")
    ).filter(F.col("order_month").isNotNull() & F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return rows.groupBy("order_month").agg(q.alias("_q")).select(
        "order_month", F.col("_q")[0].alias("median_total"), F.col("_q")[1].alias("p90_total")
    )


def approx_hot_products(items: DataFrame, threshold: float = HOT_SHARE) -> DataFrame:
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("product_id", (F.col("_n") / total).alias("share")).filter(F.col("share") > threshold)
