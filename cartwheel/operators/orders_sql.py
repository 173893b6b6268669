"""DuckDB statements of the expected results of the order checks."""

from cartwheel.operators.sql_common import current_ctes, date, integer, money, trim

_ALL = current_ctes("users", "customer_orders", "order_items", "payments")

ORDERS_WITHOUT_ITEMS_SQL = _ALL + """
SELECT o.order_id, o.user_id, o.order_date
FROM cur_customer_orders o LEFT JOIN cur_order_items i ON i.order_id = o.order_id
WHERE i.order_id IS NULL
"""

PAYMENT_MISMATCHES_SQL = _ALL + f"""
SELECT o.order_id, {money('o.total_amount')} AS total_amount,
       coalesce(sum({money('p.amount')}), 0)::DECIMAL(18,2) AS paid,
       (coalesce(sum({money('p.amount')}), 0) - {money('o.total_amount')})::DECIMAL(18,2) AS difference
FROM cur_customer_orders o LEFT JOIN cur_payments p ON p.order_id = o.order_id
WHERE {money('o.total_amount')} IS NOT NULL
GROUP BY o.order_id, o.total_amount
HAVING abs(coalesce(sum({money('p.amount')}), 0) - {money('o.total_amount')}) > 0.01
"""

ORDER_TOTALS_SQL = _ALL + f"""
SELECT o.order_id,
       coalesce(sum({money('i.line_total')}), 0)::DECIMAL(18,2) AS line_sum,
       coalesce({money('o.discount_amount')}, 0)::DECIMAL(18,2) AS discount,
       greatest(0, coalesce(sum({money('i.line_total')}), 0) - coalesce({money('o.discount_amount')}, 0))::DECIMAL(18,2) AS computed_total
FROM cur_customer_orders o LEFT JOIN cur_order_items i ON i.order_id = o.order_id
GROUP BY o.order_id, o.discount_amount
"""

ORDER_TOTAL_CHECK_SQL = _ALL + f""",
j AS (
    SELECT o.order_id, {money('o.total_amount')} AS total_amount,
           greatest(0, coalesce(sum({money('i.line_total')}), 0) - {money('o.discount_amount')}) AS expected_total,
           count(i.order_item_id) - count({money('i.line_total')}) AS bad
    FROM cur_customer_orders o LEFT JOIN cur_order_items i ON i.order_id = o.order_id
    WHERE {money('o.total_amount')} IS NOT NULL AND {money('o.discount_amount')} IS NOT NULL
    GROUP BY o.order_id, o.total_amount, o.discount_amount
)
SELECT order_id, total_amount, expected_total::DECIMAL(18,2) AS expected_total
FROM j WHERE bad = 0 AND total_amount <> expected_total
"""

LINE_TOTAL_CHECK_SQL = _ALL + f"""
SELECT order_item_id, {integer('quantity')} AS quantity, {money('unit_price')} AS unit_price,
       {money('line_total')} AS line_total,
       ({integer('quantity')} * {money('unit_price')})::DECIMAL(18,2) AS expected_line_total
FROM cur_order_items
WHERE {integer('quantity')} IS NOT NULL AND {money('unit_price')} IS NOT NULL AND {money('line_total')} IS NOT NULL
  AND {money('line_total')} <> {integer('quantity')} * {money('unit_price')}
"""

LATE_PAYMENTS_SQL = _ALL + f"""
SELECT p.payment_id, p.order_id, p.status,
       CAST({date('p.payment_date')} - {date('o.order_date')} AS INTEGER) AS days_after
FROM cur_payments p JOIN cur_customer_orders o ON o.order_id = p.order_id
WHERE {date('p.payment_date')} IS NOT NULL AND {date('o.order_date')} IS NOT NULL
  AND ({date('p.payment_date')} - {date('o.order_date')} < 0 OR {date('p.payment_date')} - {date('o.order_date')} > 5)
"""

ORDERS_BEFORE_SIGNUP_SQL = _ALL + f"""
SELECT o.order_id, o.user_id, CAST({date('u.signup_date')} - {date('o.order_date')} AS INTEGER) AS days_before
FROM cur_customer_orders o JOIN cur_users u ON u.user_id = o.user_id
WHERE {date('o.order_date')} < {date('u.signup_date')}
"""

PAYMENT_ANOMALIES_SQL = _ALL + f"""
SELECT CAST(row_number() OVER (ORDER BY {money('p.amount')} DESC NULLS LAST, p.payment_id) AS INTEGER) AS rank,
       p.payment_id, p.order_id, o.user_id, o.status AS order_status, p.status AS payment_status,
       {money('p.amount')} AS amount
FROM cur_payments p JOIN cur_customer_orders o ON o.order_id = p.order_id
WHERE p.status IS NOT NULL AND {trim('p.status')} <> '' AND p.status <> 'succeeded'
ORDER BY {money('p.amount')} DESC NULLS LAST, p.payment_id
LIMIT 5
"""

SEQUENTIAL_ORDER_IDS_SQL = _ALL + f""",
s AS (
    SELECT order_id, row_number() OVER (ORDER BY {date('order_date')} ASC NULLS LAST, order_id) AS seq
    FROM cur_customer_orders
)
SELECT order_id, CAST(seq AS BIGINT) AS seq, printf('ORD-%05d', seq) AS new_id FROM s
"""

EMAIL_CASE_COLLISIONS_SQL = _ALL + f""",
k AS (
    SELECT lower({trim('email')}) AS email_key, user_id, email
    FROM cur_users WHERE email IS NOT NULL AND {trim('email')} <> ''
),
g AS (
    SELECT email_key FROM k GROUP BY email_key
    HAVING count(DISTINCT user_id) > 1 AND count(DISTINCT email) > 1
)
SELECT k.email_key, k.user_id, k.email FROM k JOIN g USING (email_key)
"""

VALIDATION_SUMMARY_SQL = _ALL + f""",
w AS (
    SELECT count(*) AS n FROM cur_customer_orders o
    WHERE NOT EXISTS (SELECT 1 FROM cur_order_items i WHERE i.order_id = o.order_id)
),
m AS (
    SELECT count(*) AS n FROM (
        SELECT o.order_id
        FROM cur_customer_orders o LEFT JOIN cur_payments p ON p.order_id = o.order_id
        WHERE {money('o.total_amount')} IS NOT NULL
        GROUP BY o.order_id, o.total_amount
        HAVING abs(coalesce(sum({money('p.amount')}), 0) - {money('o.total_amount')}) > 0.01)
)
SELECT 'orders_without_items' AS "check", CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(n AS BIGINT) AS details FROM w
UNION ALL
SELECT 'payment_mismatches', CASE WHEN n = 0 THEN 'pass' ELSE 'warn' END, CAST(n AS BIGINT) FROM m
"""
