"""Exact reference values for the estimate reports, as plain SQL for DuckDB."""

from pricewright.operators.rules_sql import (
    LINE_KEY_SQL,
    ORDER,
    IS_PENDING,
    STANDARD_TARGETS,
    values_differ,
    select_open_lines,
)

SORTED_DRIFTS = f"""
SELECT division_id, min(unit_price)::DOUBLE / unit_price_excl_tax::DOUBLE - 1 AS drift
FROM order_lines JOIN price_list_items USING (product_id)
WHERE {IS_PENDING} AND unit_price_excl_tax > 0 AND price_list_id = '4' AND unit_price > 0
GROUP BY {LINE_KEY_SQL}, unit_price_excl_tax ORDER BY drift"""

EXACT_DISTINCT_COUNTS = f"""
SELECT price_list_id, coalesce(period, 'ALL'), count(DISTINCT ({LINE_KEY_SQL})), count(DISTINCT ({ORDER})),
    count(DISTINCT product_id)
FROM (SELECT *, strftime(issue_date, '%Y-%m') AS period FROM ({select_open_lines("issue_date IS NOT NULL")}))
JOIN price_list_items USING (product_id) WHERE {values_differ("unit_price_excl_tax", "unit_price")}
GROUP BY price_list_id, ROLLUP (period)"""

TARGETS_BY_PRODUCT = (
    f"SELECT product_id, count(*) FROM ({STANDARD_TARGETS}) GROUP BY ALL"
)
