"""DuckDB SQL equivalents of the dry-run reports."""

from string import ascii_lowercase, ascii_uppercase

from pricewright.operators.rules_sql import (
    IN_SCOPE,
    LINE_KEY_SQL,
    ORDER,
    IS_PENDING,
    STANDARD_TARGETS,
    values_differ,
    select_open_lines,
    multiply_rounded,
    with_rates,
)

_PRICE_DIFFERS = values_differ("unit_price_excl_tax", "unit_price")
_LIST_ROWS = "FROM price_list_items i WHERE i.product_id = l.product_id AND i.price_list_id IN ('4', '7')"
_PRODUCT_LOOKUP = "FROM products p WHERE p.product_id = l.product_id"

DIFFERING_LIST_ROWS = f"""
SELECT {LINE_KEY_SQL}, product_id, unit_price_excl_tax AS stored_price, price_list_id,
    unit_price AS list_price
FROM ({select_open_lines()}) JOIN price_list_items USING (product_id)
WHERE price_list_id IN ('4', '7') AND {_PRICE_DIFFERS}"""


def _normalize_code(code: str) -> str:
    return f"translate(rtrim({code}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


TARGETS_IGNORING_CASE = f"""
SELECT DISTINCT {LINE_KEY_SQL}, l.product_id, coalesce(is_exact, false) AS found_exactly
FROM order_lines l JOIN order_headers USING ({ORDER})
LEFT JOIN (SELECT {LINE_KEY_SQL}, true AS is_exact FROM ({STANDARD_TARGETS})) USING ({LINE_KEY_SQL})
JOIN products p ON {_normalize_code("p.product_id")} = {_normalize_code("l.product_id")}
JOIN price_list_items i ON {_normalize_code("i.product_id")} = {_normalize_code("l.product_id")}
WHERE {_normalize_code("division_id")} IN ('01', '02') AND {_normalize_code("order_type")} = 'NP'
    AND {_normalize_code("i.price_list_id")} IN ('4', '7')
    AND issue_date > DATE '2025-01-01' AND {IS_PENDING} AND {_PRICE_DIFFERS}"""

AFFECTED_ORDERS = f"""
SELECT {ORDER}, issue_date, total_excl_tax, targets, count(*) AS line_count
FROM (SELECT {ORDER}, count(*) AS targets FROM ({STANDARD_TARGETS}) GROUP BY ALL)
JOIN order_headers USING ({ORDER}) JOIN order_lines USING ({ORDER})
GROUP BY ALL"""

SELECTED_PRICES = f"""
SELECT {LINE_KEY_SQL}, product_id, unit_price_excl_tax AS old_price, new_price, price_list_id, candidates
FROM ({STANDARD_TARGETS})"""

RISKY_TARGETS = f"""
SELECT {LINE_KEY_SQL}, product_id, unit_price_excl_tax AS old_price, new_price,
    coalesce(new_price, 0) <= 0 AS no_price, rate IS NULL AS stale_tax,
    candidate_prices > 1 AS ambiguous, coalesce(pct, 0) > 100 AS over_discounted
FROM ({with_rates(STANDARD_TARGETS)})
WHERE no_price OR stale_tax OR ambiguous OR over_discounted"""

INVOICED_EXPOSURE = f"""
SELECT {ORDER}, count(*) AS line_count,
    sum({multiply_rounded("move", "qty_invoiced")}) AS restated_amount,
    sum({multiply_rounded("move", "qty_ordered - qty_invoiced")}) AS open_amount
FROM (
    SELECT *, coalesce(new_price, 0) - coalesce(unit_price_excl_tax, 0) AS move
    FROM ({STANDARD_TARGETS}))
WHERE qty_invoiced > 0 GROUP BY ALL"""

TARGET_FUNNEL = f"""
SELECT division_id, outcome, count(*) AS line_count, count(DISTINCT ({ORDER})) AS order_count,
    sum(coalesce(net_subtotal_excl_tax, 0)) AS net_sum
FROM (
    SELECT l.*,
        CASE WHEN NOT ({IN_SCOPE}) THEN 'other_scope'
            WHEN h.order_number IS NULL THEN 'no_header'
            WHEN issue_date IS NULL OR issue_date <= DATE '2025-01-01' THEN 'too_early'
            WHEN NOT coalesce({IS_PENDING}, false) THEN 'not_pending'
            WHEN NOT EXISTS ({_PRODUCT_LOOKUP}) THEN 'unknown_product'
            WHEN NOT EXISTS ({_LIST_ROWS}) THEN 'unlisted'
            WHEN NOT EXISTS ({_LIST_ROWS} AND {_PRICE_DIFFERS}) THEN 'price_current'
            ELSE 'target' END AS outcome
    FROM order_lines l LEFT JOIN order_headers h USING ({ORDER}))
GROUP BY ALL"""

UNREPRICEABLE_LINES = f"""
SELECT * FROM (
    SELECT {LINE_KEY_SQL}, product_id,
        CASE WHEN h.order_number IS NULL THEN 'no_header'
            WHEN issue_date IS NULL THEN 'no_issue_date'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN NOT EXISTS ({_PRODUCT_LOOKUP}) THEN 'unknown_product'
            WHEN NOT EXISTS ({_LIST_ROWS}) THEN 'unlisted' END AS reason,
        net_subtotal_excl_tax
    FROM order_lines l LEFT JOIN order_headers h USING ({ORDER})
    WHERE {IN_SCOPE} AND {IS_PENDING} AND coalesce(issue_date > DATE '2025-01-01', true))
WHERE reason IS NOT NULL"""

PRICE_CYCLES = f"""
WITH RECURSIVE walk AS (
    SELECT {LINE_KEY_SQL}, product_id, unit_price_excl_tax AS price, []::VARCHAR[] AS earlier
    FROM ({STANDARD_TARGETS})
    UNION ALL
    SELECT {LINE_KEY_SQL}, product_id,
        if(bool_or({values_differ("price", "unit_price")}),
            first(unit_price ORDER BY price_list_id, unit_price NULLS LAST)
                FILTER (price IS NULL OR {values_differ("price", "unit_price")}),
            price),
        list_append(earlier, coalesce(price::VARCHAR, 'none'))
    FROM walk JOIN price_list_items USING (product_id)
    WHERE price_list_id IN ('4', '7') AND NOT list_contains(earlier, coalesce(price::VARCHAR, 'none'))
    GROUP BY {LINE_KEY_SQL}, product_id, price, earlier)
SELECT {LINE_KEY_SQL}, len(earlier)::INT AS runs,
    (len(earlier) - list_position(earlier, coalesce(price::VARCHAR, 'none')) + 1)::INT AS cycle_length,
    price AS last_price, NOT EXISTS ({_LIST_ROWS} AND {values_differ("price", "unit_price")}) AS settled
FROM walk l WHERE list_contains(earlier, coalesce(price::VARCHAR, 'none'))"""

TARGETS_BY_STRATUM = f"""
SELECT {LINE_KEY_SQL}, product_type, count(*) OVER (PARTITION BY division_id, product_type),
    unit_price_excl_tax, new_price
FROM ({STANDARD_TARGETS})"""
