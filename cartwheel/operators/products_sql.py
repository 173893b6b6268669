"""DuckDB statements of the expected results of the product operators."""

from cartwheel.operators.sql_common import current_ctes, integer, money

_P = current_ctes("products", "order_items")

PRODUCT_REVENUE_SQL = _P + f""",
r AS (
    SELECT p.product_id, p.name, p.category, count(*) AS lines,
           coalesce(sum({integer('i.quantity')}), 0) AS units,
           coalesce(sum({money('i.line_total')}), 0)::DECIMAL(18,2) AS revenue
    FROM cur_order_items i JOIN cur_products p ON p.product_id = i.product_id
    GROUP BY p.product_id, p.name, p.category
)
SELECT product_id, name, category, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS rank
FROM r
"""

TOP_PRODUCTS_SQL = _P + f""",
r AS (
    SELECT p.product_id, p.name, round(coalesce(sum({money('i.line_total')}), 0), 2) AS revenue
    FROM cur_order_items i JOIN cur_products p ON p.product_id = i.product_id
    GROUP BY p.product_id, p.name
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, name, revenue::DOUBLE AS revenue
FROM r ORDER BY revenue DESC, product_id LIMIT 5
"""

UNIT_PRICE_CHECK_SQL = _P + f"""
SELECT i.order_item_id, i.product_id, {money('i.unit_price')} AS unit_price, {money('p.price')} AS catalog_price
FROM cur_order_items i JOIN cur_products p ON p.product_id = i.product_id
WHERE {money('i.unit_price')} IS NOT NULL AND {money('p.price')} IS NOT NULL
  AND {money('i.unit_price')} <> {money('p.price')}
"""

RESTRICT_DELETE_SQL = _P + """
SELECT p.product_id, CAST(count(i.order_item_id) AS BIGINT) AS referencing_lines,
       count(i.order_item_id) > 0 AS blocked
FROM cur_products p LEFT JOIN cur_order_items i ON i.product_id = p.product_id
WHERE p.is_active = 'false'
GROUP BY p.product_id
"""

VARIANT_FAMILIES_SQL = current_ctes("products") + f""",
stripped AS (
    SELECT category, price,
           CASE WHEN name LIKE '% (relisted)' THEN name[1:length(name) - 11] ELSE name END AS base
    FROM cur_products
),
split AS (
    SELECT category, price,
           regexp_extract(base, '^(.*?)((?: (?:Plus|Mini|XL))*)$', 1) AS family,
           regexp_extract(base, '^(.*?)((?: (?:Plus|Mini|XL))*)$', 2) AS suffixes,
           base
    FROM stripped
)
SELECT category, CASE WHEN base IS NULL THEN NULL ELSE family END AS family,
       CAST(count(*) AS BIGINT) AS products,
       CAST(max(CASE WHEN base IS NULL THEN NULL ELSE length(suffixes) - length(replace(suffixes, ' ', '')) END) AS INTEGER) AS max_depth,
       min({money('price')}) AS min_price, max({money('price')}) AS max_price
FROM split GROUP BY 1, 2
"""
