"""DuckDB SQL equivalents of the price list reports."""

from pricewright.operators.rules_sql import PRICE_KEY_SQL, IS_PENDING, multiply_rounded

PRICE_CONFLICTS = f"""
WITH items AS (
    SELECT {PRICE_KEY_SQL}, coalesce(unit_price, -1) AS price,
        count(DISTINCT coalesce(unit_price, -1)) OVER (PARTITION BY {PRICE_KEY_SQL}) AS in_list
    FROM price_list_items WHERE price_list_id IN ('4', '7'))
SELECT product_id, count(*) AS list_rows, count(DISTINCT price) AS distinct_prices,
    min(price) AS low_price, max(price) AS high_price, max(in_list) > 1 AS within_list,
    (SELECT count(*) FROM order_lines l WHERE l.product_id = items.product_id AND {IS_PENDING})
        AS pending_lines
FROM items GROUP BY product_id HAVING count(DISTINCT price) > 1"""

LIST_COVERAGE = f"""
WITH cells AS (
    SELECT *, unnest((SELECT list(DISTINCT price_list_id) FROM price_list_items)) AS price_list_id,
        (SELECT count(*) FROM order_lines l WHERE l.product_id = p.product_id AND {IS_PENDING}) AS lines
    FROM products p),
entries AS (
    SELECT {PRICE_KEY_SQL}, count(*) FILTER (unit_price >= 0) > 0 AS has_price
    FROM price_list_items GROUP BY ALL)
SELECT price_list_id, product_type, count(*) AS product_count, count(has_price) AS listed,
    count(*) FILTER (has_price) AS priced, sum(if(has_price, 0, lines))::BIGINT AS unpriced_lines
FROM cells LEFT JOIN entries USING ({PRICE_KEY_SQL}) GROUP BY ALL"""

VALUE_UNDER_EACH_LIST = f"""
SELECT price_list_id, division_id, count(*) AS covered_lines,
    count(*) FILTER (unit_price_excl_tax IS DISTINCT FROM price) AS changed_lines,
    sum({multiply_rounded("unit_price_excl_tax", "qty_ordered")}) AS gross_now,
    sum({multiply_rounded("price", "qty_ordered")}) AS gross_then
FROM order_lines JOIN (
    SELECT {PRICE_KEY_SQL}, min(unit_price) AS price FROM price_list_items WHERE unit_price >= 0 GROUP BY ALL
) USING (product_id)
WHERE {IS_PENDING} GROUP BY ALL"""
