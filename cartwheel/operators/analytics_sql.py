"""DuckDB statements of the expected results of the analytics operators,
written in the plain join-then-group form."""

from cartwheel.operators.sql_common import current_ctes, date, money, month

_U = current_ctes("users", "customer_orders", "payments")

CUSTOMER_ACTIVITY_SQL = _U + f"""
SELECT u.user_id,
       u.first_name || ' ' || u.last_name AS customer_name,
       {month(date('u.signup_date'))} AS cohort_month,
       CAST(count(o.order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(coalesce({money('o.total_amount')}, 0)), 0) AS DOUBLE) AS total_revenue,
       CAST(CASE WHEN count(o.order_id) = 0 THEN 0
            ELSE coalesce(sum(coalesce({money('o.total_amount')}, 0)), 0) / count(o.order_id) END AS DOUBLE) AS avg_order_value
FROM cur_users u LEFT JOIN cur_customer_orders o ON o.user_id = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name, u.signup_date
"""

CUSTOMER_REVENUE_SQL = _U + f""",
r AS (
    SELECT u.user_id, u.segment, count(o.order_id) AS orders,
           coalesce(sum({money('o.total_amount')}), 0)::DECIMAL(18,2) AS revenue
    FROM cur_users u LEFT JOIN cur_customer_orders o ON o.user_id = u.user_id
    GROUP BY u.user_id, u.segment
)
SELECT user_id, segment, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS BIGINT) AS rank
FROM r
"""

PAYMENT_METHOD_HEALTH_SQL = current_ctes("payments") + f"""
SELECT payment_method, {month(date('payment_date'))} AS payment_month,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(CASE WHEN status = 'succeeded' THEN 1 END) AS BIGINT) AS succeeded,
       count(CASE WHEN status = 'succeeded' THEN 1 END)::DOUBLE / count(*) AS success_rate,
       coalesce(sum(CASE WHEN status = 'succeeded' THEN {money('amount')} END), 0)::DECIMAL(18,2) AS collected
FROM cur_payments
WHERE {date('payment_date')} IS NOT NULL
GROUP BY 1, 2
"""

SEGMENT_REVENUE_SQL = current_ctes("users", "customer_orders") + f"""
SELECT u.segment, {month(date('o.order_date'))} AS order_month,
       CAST(count(DISTINCT o.user_id) AS BIGINT) AS buyers,
       CAST(count(*) AS BIGINT) AS orders,
       coalesce(sum({money('o.total_amount')}), 0)::DECIMAL(18,2) AS revenue
FROM cur_customer_orders o JOIN cur_users u ON u.user_id = o.user_id
WHERE {date('o.order_date')} IS NOT NULL
GROUP BY 1, 2
"""
