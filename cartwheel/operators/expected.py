"""Registry of the DuckDB statements that state expected query results."""

from cartwheel.operators import analytics_sql as A
from cartwheel.operators import orders_sql as O
from cartwheel.operators import products_sql as P
from cartwheel.operators import streams_sql as S

EXPECTED_SQL: dict[str, str] = {
    "customer_activity": A.CUSTOMER_ACTIVITY_SQL,
    "customer_revenue": A.CUSTOMER_REVENUE_SQL,
    "product_revenue": P.PRODUCT_REVENUE_SQL,
    "top_products": P.TOP_PRODUCTS_SQL,
    "unit_price_check": P.UNIT_PRICE_CHECK_SQL,
    "restrict_delete": P.RESTRICT_DELETE_SQL,
    "variant_families": P.VARIANT_FAMILIES_SQL,
    "orders_without_items": O.ORDERS_WITHOUT_ITEMS_SQL,
    "payment_mismatches": O.PAYMENT_MISMATCHES_SQL,
    "validation_summary": O.VALIDATION_SUMMARY_SQL,
    "order_totals": O.ORDER_TOTALS_SQL,
    "order_total_check": O.ORDER_TOTAL_CHECK_SQL,
    "line_total_check": O.LINE_TOTAL_CHECK_SQL,
    "late_payments": O.LATE_PAYMENTS_SQL,
    "orders_before_signup": O.ORDERS_BEFORE_SIGNUP_SQL,
    "payment_anomalies": O.PAYMENT_ANOMALIES_SQL,
    "sequential_order_ids": O.SEQUENTIAL_ORDER_IDS_SQL,
    "email_case_collisions": O.EMAIL_CASE_COLLISIONS_SQL,
    "payment_method_health": A.PAYMENT_METHOD_HEALTH_SQL,
    "segment_revenue": A.SEGMENT_REVENUE_SQL,
    "stream_daily_payments": S.STREAM_DAILY_PAYMENTS_SQL,
    "stream_order_months": S.STREAM_ORDER_MONTHS_SQL,
}
