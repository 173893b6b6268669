"""DuckDB statements of the final results the streaming jobs maintain."""

from cartwheel.operators.sql_common import current_ctes, date, money

STREAM_DAILY_PAYMENTS_SQL = current_ctes("payments") + f"""
SELECT {date('payment_date')} AS payment_date,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(CASE WHEN status = 'succeeded' THEN 1 END) AS BIGINT) AS succeeded,
       coalesce(sum(CASE WHEN status = 'succeeded' THEN {money('amount')} END), 0)::DECIMAL(18,2) AS collected
FROM cur_payments
WHERE {date('payment_date')} IS NOT NULL
GROUP BY 1
"""

STREAM_ORDER_MONTHS_SQL = current_ctes("customer_orders") + f"""
SELECT strftime({date('order_date')}, '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS orders,
       coalesce(sum({money('total_amount')}), 0)::DECIMAL(18,2) AS revenue
FROM cur_customer_orders
WHERE {date('order_date')} IS NOT NULL
GROUP BY 1
"""
