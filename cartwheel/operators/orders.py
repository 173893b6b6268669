"""Order-level integrity checks and report sections over current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.operators.ranking import row_numbers
from cartwheel.operators.skew import salted_join

MISMATCH_TOLERANCE = "0.01"


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders that no current order line points to. Lines are first
    reduced to distinct order ids, so an order with very many lines costs one
    row in the join."""
    with_lines = items.select("order_id").distinct()
    return orders.join(with_lines, "order_id", "left_anti").select("order_id", "user_id", "order_date")


def paid_per_order(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(F.sum(P.money("amount")).alias("paid"))


def payment_mismatches(orders: DataFrame, payments: DataFrame, tolerance: str = MISMATCH_TOLERANCE) -> DataFrame:
    """Orders whose payments (all statuses) differ from the total by more
    than the tolerance; compared exactly in decimals."""
    totals = orders.select("order_id", P.money("total_amount").alias("total_amount")).filter(
        F.col("total_amount").isNotNull()
    )
    joined = totals.join(paid_per_order(payments), "order_id", "left").select(
        "order_id", "total_amount", F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("paid")
    )
    diff = F.col("paid") - F.col("total_amount")
    return joined.filter(F.abs(diff) > F.lit(tolerance).cast("decimal(4,2)")).select(
        "order_id",
        "total_amount",
        F.col("paid").try_cast(P.MONEY).alias("paid"),
        diff.try_cast(P.MONEY).alias("difference"),
    )


def validation_summary(without_items: DataFrame, mismatches: DataFrame) -> DataFrame:
    """The two report checks: orders without items fail, payment mismatches
    warn."""
    a = without_items.agg(F.count(F.lit(1)).alias("details")).select(
        F.lit("orders_without_items").alias("check"),
        F.when(F.col("details") == 0, "pass").otherwise("fail").alias("status"),
        F.col("details").cast("bigint").alias("details"),
    )
    b = mismatches.agg(F.count(F.lit(1)).alias("details")).select(
        F.lit("payment_mismatches").alias("check"),
        F.when(F.col("details") == 0, "pass").otherwise("warn").alias("status"),
        F.col("details").cast("bigint").alias("details"),
    )
    return a.unionByName(b)


def line_sums(items: DataFrame) -> DataFrame:
    """Per order_id: sum of parseable line totals and whether every line parsed."""
    return items.groupBy("order_id").agg(
        F.sum(P.money("line_total")).alias("line_sum"),
        F.count(F.when(P.money("line_total").isNull(), 1)).alias("bad_lines"),
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total recomputed: line totals less discount, floored at 0."""
    zero = F.lit(0).cast(P.MONEY)
    j = orders.select("order_id", "discount_amount").join(line_sums(items), "order_id", "left")
    line_sum = F.coalesce(F.col("line_sum"), F.lit(0).cast("decimal(28,2)"))
    discount = F.coalesce(P.money("discount_amount"), zero)
    return j.select(
        "order_id",
        line_sum.try_cast(P.MONEY).alias("line_sum"),
        discount.alias("discount"),
        F.greatest(F.lit(0).cast("decimal(28,2)"), line_sum - discount).try_cast(P.MONEY).alias("computed_total"),
    )


def order_total_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is not max(0, line totals - discount); only
    orders whose total, discount and every line parse are judged."""
    j = orders.select(
        "order_id", P.money("total_amount").alias("total_amount"), P.money("discount_amount").alias("discount")
    ).filter(F.col("total_amount").isNotNull() & F.col("discount").isNotNull())
    j = j.join(line_sums(items), "order_id", "left").filter(F.coalesce("bad_lines", F.lit(0)) == 0)
    expected = F.greatest(
        F.lit(0).cast("decimal(28,2)"), F.coalesce("line_sum", F.lit(0).cast("decimal(28,2)")) - F.col("discount")
    )
    return j.select("order_id", "total_amount", expected.alias("expected_total")).filter(
        F.col("total_amount") != F.col("expected_total")
    ).select("order_id", "total_amount", F.col("expected_total").try_cast(P.MONEY).alias("expected_total"))


def line_total_check(items: DataFrame) -> DataFrame:
    """Order lines whose line total is not exactly quantity x unit price."""
    rows = items.select(
        "order_item_id",
        P.integer("quantity").alias("quantity"),
        P.money("unit_price").alias("unit_price"),
        P.money("line_total").alias("line_total"),
    ).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("line_total").isNotNull())
    expected = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    return rows.filter(F.col("line_total") != expected).select(
        "order_item_id", "quantity", "unit_price", "line_total", expected.try_cast(P.MONEY).alias("expected_line_total")
    )


def late_payments(orders: DataFrame, payments: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Payments dated before their order or more than five days after it.
    ``hot`` may list hot order ids counted elsewhere (see ``skew``)."""
    o = orders.select("order_id", P.date("order_date").alias("order_date")).filter(F.col("order_date").isNotNull())
    p = payments.select("payment_id", "order_id", "status", P.date("payment_date").alias("payment_date")).filter(
        F.col("payment_date").isNotNull()
    )
    days = F.datediff("payment_date", "order_date")
    return salted_join(p, o, "order_id", hot=hot).select("payment_id", "order_id", "status", days.alias("days_after")).filter(
        (F.col("days_after") < 0) | (F.col("days_after") > 5)
    )


def orders_before_signup(users: DataFrame, orders: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Orders dated before their user's signup date. ``hot`` may list hot
    user ids counted elsewhere (see ``skew``)."""
    u = users.select("user_id", P.date("signup_date").alias("signup_date")).filter(F.col("signup_date").isNotNull())
    o = orders.select("order_id", "user_id", P.date("order_date").alias("order_date")).filter(
        F.col("order_date").isNotNull()
    )
    return salted_join(o, u, "user_id", hot=hot).filter(F.col("order_date") < F.col("signup_date")).select(
        "order_id", "user_id", F.datediff("signup_date", "order_date").alias("days_before")
    )


def payment_anomalies(orders: DataFrame, payments: DataFrame, k: int = 5, hot: DataFrame | None = None) -> DataFrame:
    """The k largest payments whose status is present and not 'succeeded'.
    ``hot`` may list hot order ids counted elsewhere (see ``skew``)."""
    cand = payments.filter(P.is_present("status") & (F.col("status") != "succeeded")).select(
        "payment_id", "order_id", F.col("status").alias("payment_status"), P.money("amount").alias("amount")
    )
    order = [F.col("amount").desc_nulls_last(), F.col("payment_id").asc()]
    top = (
        salted_join(cand, orders.select("order_id", "user_id", F.col("status").alias("order_status")), "order_id", hot=hot)
        .orderBy(*order)
        .limit(k)
    )
    # The window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "payment_id",
        "order_id",
        "user_id",
        "order_status",
        "payment_status",
        "amount",
    )


def sequential_order_ids(orders: DataFrame, prefix: str = "ORD") -> DataFrame:
    """Gap-free sequence numbers in order-date order (unparseable dates last,
    ties by order_id) and zero-padded display ids."""
    rows = orders.select("order_id", P.date("order_date").alias("_d"))
    ranked = row_numbers(rows, [F.col("_d").asc_nulls_last(), F.col("order_id").asc()], "seq")
    return ranked.select(
        "order_id", F.col("seq").cast("bigint"), F.format_string(f"{prefix}-%05d", F.col("seq")).alias("new_id")
    )


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Users whose emails only differ in case or surrounding white space."""
    keyed = users.filter(P.is_present("email")).select(
        F.lower(P.trimmed("email")).alias("email_key"), "user_id", "email"
    )
    groups = (
        keyed.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("email").alias("lo"),
            F.max("email").alias("hi"),
        )
        .filter((F.col("n") > 1) & (F.col("lo") != F.col("hi")))
        .select("email_key")
    )
    return salted_join(keyed, groups, "email_key", "left_semi").select("email_key", "user_id", "email")


def revenue_bridge(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order month: line revenue, discounts, order revenue and collected money, and
    what lies between them. Lines and payments count in the month of their order; those
    of no order, and orders without a date, form the row without a month.

    The three tables are stacked and summed per order, so that each order's parts meet
    in one shuffle, after partial sums, and nothing unmatched is lost.
    """
    sums = ("line_revenue", "discounts", "order_revenue", "collected")

    def part(rows: DataFrame, month: Column | None = None, **amounts: Column) -> DataFrame:
        month = F.lit(None).cast("string") if month is None else month
        return rows.select("order_id", month.alias("order_month"), *[amounts.get(c, F.lit(None)).cast(P.MONEY).alias(c) for c in sums])

    paid = F.when(F.col("status") == "succeeded", P.money("amount"))
    per_order = (
        part(orders, P.month(P.date("order_date")), discounts=P.money("discount_amount"), order_revenue=P.money("total_amount"))
        .unionByName(part(items, line_revenue=P.money("line_total")))
        .unionByName(part(payments, collected=paid))
        .groupBy("order_id")
        .agg(F.max("order_month").alias("order_month"), *[F.sum(c).alias(c) for c in sums])
    )
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in sums}
    differences = {
        "other_difference": total["order_revenue"] - (total["line_revenue"] - total["discounts"]),
        "uncollected": total["order_revenue"] - total["collected"],
    }
    columns = ("line_revenue", "discounts", "other_difference", "order_revenue", "collected", "uncollected")
    return per_order.groupBy("order_month").agg(*[(total | differences)[c].cast(P.MONEY).alias(c) for c in columns])
