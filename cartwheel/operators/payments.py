"""Payment attempts per order, and refunds by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import parse as P


def retry_chains(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with payments, its attempts up to the first that succeeded.

    Attempts go by date, undated ones last, then by payment id. The days run from
    the first attempt to the successful one.
    """
    date = P.date("payment_date")
    attempt = F.struct(date.isNull().alias("undated"), date.alias("date"), "payment_id", "status")
    known = payments.join(orders.select("order_id"), "order_id", "left_semi")
    chains = known.groupBy("order_id").agg(F.array_sort(F.collect_list(attempt)).alias("all"))
    won = F.array_position(F.transform("all", lambda a: F.coalesce(a["status"] == "succeeded", F.lit(False))), F.lit(True))
    chains = chains.withColumn("succeeded", won > 0).withColumn(
        "chain", F.slice("all", 1, F.when(won > 0, won).otherwise(F.size("all")).cast("int"))
    )
    days = F.date_diff(F.element_at("chain", -1)["date"], F.element_at("chain", 1)["date"])
    return chains.select(
        "order_id",
        F.size("chain").cast("bigint").alias("attempts"),
        F.col("chain.payment_id").alias("payment_ids"),
        F.col("chain.status").alias("statuses"),
        "succeeded",
        F.when(F.col("succeeded"), days).alias("days_to_success"),
    )


def refund_rate(payments: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, the share of refunds in the money moved for it.

    Succeeded and refunded payments are summed per order and spread over the
    order's lines in proportion to their totals.
    """
    amount, total = P.money("amount"), P.money("line_total")
    moved = payments.where(F.col("status").isin("succeeded", "refunded") & (amount > 0) & F.col("order_id").isNotNull())
    per_order = moved.groupBy("order_id").agg(
        F.sum(amount).cast("double").alias("paid"),
        F.sum(F.when(F.col("status") == "refunded", amount).otherwise(0)).cast("double").alias("refunded"),
    )
    lines = items.where((total > 0) & F.col("order_id").isNotNull()).groupBy("order_id", "product_id").agg(F.sum(total).cast("double").alias("part"))
    whole = lines.groupBy("order_id").agg(F.sum("part").alias("whole"))
    share = F.col("part") / F.col("whole")
    spread = lines.join(whole, "order_id").join(per_order, "order_id")
    sums = spread.groupBy("product_id").agg(
        F.sum(F.col("paid") * share).alias("paid_amount"), F.sum(F.col("refunded") * share).alias("refunded_amount")
    )
    return sums.join(products.select("product_id"), "product_id", "left_semi").withColumn(
        "refund_rate", F.col("refunded_amount") / F.col("paid_amount")
    )


def unusual_buyers(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users with more orders than their segment's third quartile plus three times
    the distance between its quartiles. Quartiles count users without orders."""
    counts = orders.groupBy("user_id").agg(F.count("*").alias("orders"))
    each = users.select("user_id", "segment").join(counts, "user_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    # Few distinct counts exist, so quartiles are read from how many users have each.
    spread = each.groupBy("segment", "orders").agg(F.count("*").alias("users")).groupBy("segment").agg(
        F.array_sort(F.collect_list(F.struct("orders", "users"))).alias("counts"), F.sum("users").alias("all")
    )

    def quartile(k: int):
        upto = F.transform(
            "counts",
            lambda c, i: F.struct(c["orders"].alias("orders"), F.aggregate(F.slice("counts", 1, i + 1), F.lit(0).cast("bigint"), lambda s, x: s + x["users"]).alias("upto")),
        )
        return F.element_at(F.filter(upto, lambda c: c["upto"] * 4 >= F.col("all") * k), 1)["orders"]

    limits = spread.select(F.col("segment").alias("_segment"), (quartile(3) + 3 * (quartile(3) - quartile(1))).alias("threshold"))
    return (
        each.join(limits, F.col("segment").eqNullSafe(F.col("_segment")))
        .where("orders > threshold")
        .select("user_id", "segment", "orders", "threshold")
    )
