"""Jobs over one folder of shop tables: customer, cohort, product and
order analytics, and the quality report sections.

Each job takes ``(spark, root)``, where ``root`` holds the raw tables, and
returns a lazy DataFrame. Jobs whose result must also be exported write it
once into a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import analytics as A
from cartwheel.operators import basket, forecast
from cartwheel.operators import orders as O
from cartwheel.operators import payments as PY
from cartwheel.operators import products as PR
from cartwheel.operators.skew import hot_keys
from cartwheel.plans.shop import Shop
from cartwheel.session import checkpointed, new_output_dir
from cartwheel.sources import files


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.customer_activity(s.users, s.orders)


def payment_health(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.payment_health(s.orders, s.payments)


def order_frequency(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.order_frequency(s.users, s.orders)


def cohort_clv_result(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.cohort_clv(s.users, s.orders, s.payments)


def cohort_clv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cohort lifetime value, exported as CSV (month order, header) and JSON
    records (sorted keys, explicit nulls). Returns the exported rows."""
    out_dir = out_dir or new_output_dir(spark, "cohort_clv")
    result = checkpointed(cohort_clv_result(spark, root))
    files.write_csv(result, f"{out_dir}/csv")
    files.write_json(result, f"{out_dir}/json")
    return result


def cohort_insights(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.cohort_insights(s.users, s.orders)


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.customer_revenue(s.users, s.orders)


def high_value_customers(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.high_value_customers(s.users, s.orders)


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PR.product_revenue(s.items, s.products)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PR.top_products(s.items, s.products)


def unit_price_check(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PR.unit_price_check(s.items, s.products, hot_keys(s.raw("order_items"), "product_id"))


def variant_families(spark: SparkSession, root: str) -> DataFrame:
    return PR.variant_families(Shop(spark, root).products)


def restrict_delete(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PR.restrict_delete(s.products, s.items)


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.orders_without_items(s.orders, s.items)


def payment_mismatches(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.payment_mismatches(s.orders, s.payments)


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.validation_summary(O.orders_without_items(s.orders, s.items), O.payment_mismatches(s.orders, s.payments))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.order_totals(s.orders, s.items)


def order_total_check(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.order_total_check(s.orders, s.items)


def line_total_check(spark: SparkSession, root: str) -> DataFrame:
    return O.line_total_check(Shop(spark, root).items)


def late_payments(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.late_payments(s.orders, s.payments, hot_keys(s.raw("payments"), "order_id"))


def orders_before_signup(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.orders_before_signup(s.users, s.orders, hot_keys(s.raw("customer_orders"), "user_id"))


def payment_anomalies(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.payment_anomalies(s.orders, s.payments, hot=hot_keys(s.raw("payments"), "order_id"))


def sequential_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return O.sequential_order_ids(Shop(spark, root).orders)


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return O.email_case_collisions(Shop(spark, root).users)


# Quality report ---------------------------------------------------------

REPORT_TABLES = ("users", "products", "customer_orders", "order_items", "payments", "upload_files")


def report_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of the quality report, computed in one plan and frozen.

    The six sections are one union; Spark runs their stages side by side and
    only the small union is written to the checkpoint."""
    from cartwheel.operators import report as RP
    from cartwheel.operators.profile import table_row_counts

    s = Shop(spark, root)
    raw = {t: s.raw(t) for t in REPORT_TABLES}
    return checkpointed(RP.report_entries(
        table_row_counts(raw, REPORT_TABLES),
        O.validation_summary(O.orders_without_items(s.orders, s.items), O.payment_mismatches(s.orders, s.payments)),
        PR.top_products(s.items, s.products),
        A.high_value_customers(s.users, s.orders),
        O.payment_anomalies(s.orders, s.payments, hot=hot_keys(s.raw("payments"), "order_id")),
        A.cohort_insights(s.users, s.orders),
        REPORT_TABLES,
    ))


def quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Report rows (section, position, entry_key, figure, status); also
    writes the report as one JSON document and as Markdown lines."""
    from cartwheel.operators import report as RP

    out_dir = out_dir or new_output_dir(spark, "quality_report")
    entries = report_entries(spark, root)
    RP.report_document(entries).coalesce(1).write.mode("errorifexists").text(f"{out_dir}/report.json")
    RP.markdown_lines(entries).orderBy("position").select("line").coalesce(1).write.mode("errorifexists").text(
        f"{out_dir}/report.md"
    )
    return RP.report_rows(entries)


def report_document(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The report as one JSON document (one row, column ``document``)."""
    from cartwheel.operators import report as RP

    out_dir = out_dir or new_output_dir(spark, "report_document")
    doc = checkpointed(RP.report_document(report_entries(spark, root)))
    doc.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/report.json")
    return doc


# Approximate figures ----------------------------------------------------


def approx_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators.approx import approx_buyers_by_month as run

    return run(Shop(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators.approx import approx_order_value_quantiles as run

    return run(Shop(spark, root).orders)


def approx_hot_products(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators.approx import approx_hot_products as run

    return run(Shop(spark, root).items)


# Mix reports -----------------------------------------------------------


def payment_method_health(spark: SparkSession, root: str) -> DataFrame:
    return A.payment_method_health(Shop(spark, root).payments)


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.segment_revenue(s.users, s.orders)


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The Markdown report as ordered (position, line) rows."""
    from cartwheel.operators import report as RP

    return RP.markdown_lines(report_entries(spark, root))


def payment_retry_chains(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PY.retry_chains(s.orders, s.payments)


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PY.refund_rate(s.payments, s.items, s.products)


def reseller_flags(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return PY.unusual_buyers(s.users, s.orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return A.cohort_retention(s.users, s.orders)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return O.revenue_bridge(s.orders, s.items, s.payments)


def clv_forecast(spark: SparkSession, root: str, cutoff: str = "2024-05-27") -> DataFrame:
    s = Shop(spark, root)
    return forecast.clv_forecast(s.users, s.orders, cutoff)


def cross_sell(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return basket.cross_sell(s.items, s.products)
