"""Customer and cohort analytics over current rows.

All operators take *current* tables (one row per key, raw text columns) and
aggregate before they join: payments are first reduced to one row per order,
orders to one row per (user, month) and then per user, so no join multiplies
revenue and every hot user or order is pre-aggregated map-side before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.operators.ranking import row_numbers

SUCCEEDED = "succeeded"


def payment_attempts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per current order: payment attempts and successes.

    An order without payments counts as one unsuccessful attempt; payments of
    unknown orders drop out.
    """
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == SUCCEEDED, 1)).alias("successes"),
    )
    return orders.select("order_id", "user_id", "order_date", "total_amount").join(
        per_order, "order_id", "left"
    ).select(
        "order_id",
        "user_id",
        P.month(P.date("order_date")).alias("order_month"),
        F.coalesce(P.money("total_amount"), F.lit(0).cast(P.MONEY)).alias("revenue"),
        F.coalesce("attempts", F.lit(1)).alias("attempts"),
        F.coalesce("successes", F.lit(0)).alias("successes"),
    )


def user_rollup(order_rows: DataFrame) -> DataFrame:
    """Per ordering user: orders, revenue, distinct order months, attempts,
    successes. Two aggregation stages ((user, month), then user), so distinct
    months need no per-user collection of values."""
    by_month = order_rows.groupBy("user_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("attempts").alias("attempts"),
        F.sum("successes").alias("successes"),
    )
    return by_month.groupBy("user_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count("order_month").alias("months"),
        F.sum("attempts").alias("attempts"),
        F.sum("successes").alias("successes"),
    )


def _order_rows_without_payments(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "user_id",
        P.month(P.date("order_date")).alias("order_month"),
        F.coalesce(P.money("total_amount"), F.lit(0).cast(P.MONEY)).alias("revenue"),
        F.lit(0).alias("attempts"),
        F.lit(0).alias("successes"),
    )


def customer_name(first: str = "first_name", last: str = "last_name"):
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def customer_activity(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user: order count, revenue and mean order value; zeros for
    non-buyers. Not rounded."""
    per_user = user_rollup(_order_rows_without_payments(orders))
    zero = F.lit(0).cast(P.MONEY)
    revenue = F.coalesce(F.col("revenue"), zero)
    n = F.coalesce(F.col("orders"), F.lit(0))
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        customer_name().alias("customer_name"),
        P.month(P.date("signup_date")).alias("cohort_month"),
        n.cast("bigint").alias("order_count"),
        revenue.cast("double").alias("total_revenue"),
        F.when(n > 0, revenue.cast("double") / n).otherwise(F.lit(0.0)).alias("avg_order_value"),
    )


def payment_health(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per ordering user (known or not): share of payment attempts that
    succeeded, an unpaid order counting as one failed attempt."""
    per_user = payment_attempts(orders, payments).groupBy("user_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes")
    )
    return per_user.select(
        "user_id", (F.col("successes").cast("double") / F.col("attempts")).alias("payment_success_ratio")
    )


def order_frequency(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user: orders per distinct month with an order; 0 without months."""
    per_user = user_rollup(_order_rows_without_payments(orders))
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.when(F.col("months") > 0, F.col("orders").cast("double") / F.col("months"))
        .otherwise(F.lit(0.0))
        .alias("monthly_frequency"),
    )


def cohort_clv(users: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Lifetime value per signup-month cohort.

    customers, total revenue, the mean per-user order value and order
    frequency over all users (non-buyers at 0), and the mean payment success
    ratio over users that ordered. Means round half away from zero, exact ties
    included.
    """
    per_user = user_rollup(payment_attempts(orders, payments))
    n = F.col("orders").cast("double")
    joined = users.select("user_id", "signup_date").join(per_user, "user_id", "left").select(
        P.month(P.date("signup_date")).alias("cohort_month"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / n).otherwise(F.lit(0.0)).alias("order_value"),
        F.when(F.col("orders") > 0, F.col("successes") / F.col("attempts")).alias("ratio"),
        F.when(F.col("months") > 0, n / F.col("months")).otherwise(F.lit(0.0)).alias("frequency"),
    )
    return (
        joined.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("revenue").alias("total_revenue"),
            F.avg("order_value").alias("avg_order_value"),
            F.avg("ratio").alias("successful_payment_ratio"),
            F.avg("frequency").alias("order_frequency"),
        )
        .select(
            "cohort_month",
            F.col("customers").cast("bigint").alias("customers"),
            P.round_half_away(F.col("total_revenue"), 2).cast("double").alias("total_revenue"),
            P.rounded_mean(F.col("avg_order_value"), 2).alias("avg_order_value"),
            P.rounded_mean(F.col("successful_payment_ratio"), 3).alias("successful_payment_ratio"),
            P.rounded_mean(F.col("order_frequency"), 2).alias("order_frequency"),
        )
        .orderBy(F.col("cohort_month").asc_nulls_first())
    )


def cohort_insights(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers and order revenue (rounded to cents) per signup month."""
    per_user = orders.groupBy("user_id").agg(F.sum(P.money("total_amount")).alias("revenue"))
    return (
        users.select("user_id", "signup_date")
        .join(per_user, "user_id", "left")
        .groupBy(P.month(P.date("signup_date")).alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            F.col("customers").cast("bigint").alias("customers"),
            P.round_half_away(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")), 2)
            .cast("double")
            .alias("cohort_revenue"),
        )
        .orderBy(F.col("cohort_month").asc_nulls_first())
    )


def user_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per current user: segment, names, order count and summed totals."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(P.money("total_amount")).alias("revenue")
    )
    return users.select("user_id", "first_name", "last_name", "segment").join(per_user, "user_id", "left").select(
        "user_id",
        "first_name",
        "last_name",
        "segment",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(P.MONEY).alias("revenue"),
    )


def customer_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user ranked by summed order totals (non-buyers at 0.00)."""
    ranked = row_numbers(
        user_revenue(users, orders), [F.col("revenue").desc(), F.col("user_id").asc()], "rank"
    )
    return ranked.select("user_id", "segment", "orders", "revenue", F.col("rank").cast("bigint"))


def high_value_customers(users: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The k users with the highest summed order totals."""
    top = (
        user_revenue(users, orders)
        .withColumn("revenue", P.round_half_away(F.col("revenue"), 2))
        .orderBy(F.col("revenue").desc(), F.col("user_id").asc())
        .limit(k)
    )
    # The window runs over the k rows left after the limit.
    w = Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        customer_name().alias("customer_name"),
        "segment",
        F.col("revenue").cast("double").alias("revenue"),
    )


def payment_method_health(payments: DataFrame) -> DataFrame:
    """Per payment method (as stored) and month of a parseable payment date:
    attempts, successes (status exactly 'succeeded'), success rate and the
    collected amount of successful payments."""
    rows = payments.select(
        "payment_method",
        P.month(P.date("payment_date")).alias("payment_month"),
        (F.col("status") == SUCCEEDED).alias("ok"),
        P.money("amount").alias("amount"),
    ).filter(F.col("payment_month").isNotNull())
    agg = rows.groupBy("payment_method", "payment_month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("ok"), 1)).alias("succeeded"),
        F.sum(F.when(F.col("ok"), F.col("amount"))).alias("collected"),
    )
    return agg.select(
        "payment_method",
        "payment_month",
        F.col("attempts").cast("bigint"),
        F.col("succeeded").cast("bigint"),
        (F.col("succeeded").cast("double") / F.col("attempts")).alias("success_rate"),
        F.coalesce(F.col("collected"), F.lit(0)).cast(P.MONEY).alias("collected"),
    )


def segment_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer segment (as stored) and month of a parseable order date:
    distinct buyers, orders and order revenue. Orders of unknown users are
    left out. Orders are first reduced to (user, month) so a reseller with
    thousands of orders is combined before the join with users."""
    per_user_month = orders.select(
        "user_id", P.month(P.date("order_date")).alias("order_month"), P.money("total_amount").alias("total")
    ).filter(F.col("order_month").isNotNull()).groupBy("user_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )
    joined = per_user_month.join(users.select("user_id", "segment"), "user_id", "inner")
    return joined.groupBy("segment", "order_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    ).select(
        "segment",
        "order_month",
        F.col("buyers").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(P.MONEY).alias("revenue"),
    )


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month and months since (negative before the signup month): customers
    of the cohort, those who ordered in that month, and their share."""
    cohorts = users.select("user_id", P.month(P.date("signup_date")).alias("cohort_month")).where("cohort_month IS NOT NULL")
    size = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    active = orders.groupBy("user_id", F.trunc(P.date("order_date"), "month").alias("month")).agg(F.lit(1).alias("one")).where("month IS NOT NULL")
    since = F.months_between("month", F.to_date("cohort_month", "yyyy-MM")).cast("int")
    buyers = active.join(cohorts, "user_id").groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    return buyers.join(size, "cohort_month").select(
        "cohort_month", "months_since", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("retention")
    )
