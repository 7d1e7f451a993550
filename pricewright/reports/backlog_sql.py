"""The backlog reports as plain SQL for DuckDB."""

from pricewright.operators.rules_sql import (
    LINE_KEY_SQL,
    ORDER,
    IS_PENDING,
    values_differ,
    with_rates,
)

PENDING_LINES = f"""
SELECT {LINE_KEY_SQL}, product_id, issue_date,
    (qty_ordered - qty_invoiced)::DECIMAL(19, 4) AS qty_to_invoice,
    (qty_ordered - qty_delivered)::DECIMAL(19, 4) AS qty_to_deliver,
    round(unit_price_excl_tax::DECIMAL(38, 4) * qty_to_invoice, 2) AS open_value
FROM order_lines LEFT JOIN order_headers USING ({ORDER}) WHERE {IS_PENDING}"""

PENDING_LINE_RATES = f"""
SELECT {LINE_KEY_SQL}, rate::DECIMAL(19, 4) AS tax_rate,
    coalesce(pct, 0)::DECIMAL(19, 4) AS line_discount_pct,
    coalesce(sum(discount_pct) FILTER (discount_pct > 0), 0)::DECIMAL(19, 4) AS header_discount_pct
FROM ({with_rates("FROM order_lines")}) LEFT JOIN order_header_discounts USING ({ORDER})
WHERE {IS_PENDING} GROUP BY ALL"""

OPEN_ORDER_AGING = f"""
SELECT division_id,
    CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 7 THEN 'week' WHEN days <= 30 THEN 'month'
        WHEN days <= 90 THEN 'quarter' ELSE 'older' END AS age_band,
    count(*) AS line_count, count(DISTINCT ({ORDER})) AS order_count,
    count(*) FILTER (drifted) AS drifted_lines, sum(coalesce(net_subtotal_excl_tax, 0)) AS net_sum
FROM (
    SELECT l.*, DATE '2026-01-01' - issue_date AS days,
        EXISTS (
            FROM price_list_items i
            WHERE i.product_id = l.product_id AND i.price_list_id IN ('4', '7')
                AND {values_differ("unit_price_excl_tax", "unit_price")}) AS drifted
    FROM order_lines l LEFT JOIN order_headers USING ({ORDER}) WHERE {IS_PENDING})
GROUP BY ALL"""
