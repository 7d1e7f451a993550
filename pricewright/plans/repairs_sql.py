"""DuckDB reference queries defining the expected results of the validation and repair jobs."""

from pricewright.operators.rules_sql import (
    AMOUNT_COLUMNS_SQL,
    LINE_KEY_SQL,
    ORDER,
    IS_PENDING,
    recalculate_lines,
)

_LINES_AT_STORED_PRICE = (
    f"SELECT *, unit_price_excl_tax AS new_price FROM order_lines WHERE {IS_PENDING}"
)

REPAIRED_LINE_AMOUNTS = f"""
SELECT {LINE_KEY_SQL}, {AMOUNT_COLUMNS_SQL} FROM ({recalculate_lines(_LINES_AT_STORED_PRICE)})
EXCEPT
SELECT {LINE_KEY_SQL}, {AMOUNT_COLUMNS_SQL} FROM order_lines"""

REBUILT_ORDER_TOTALS = f"""
SELECT {ORDER}, count(*) AS line_count,
    total_excl_tax AS old_excl_tax, total_incl_tax AS old_incl_tax,
    sum(coalesce(net_subtotal_excl_tax, 0))::DECIMAL(18, 2) AS new_excl_tax,
    sum(coalesce(net_subtotal_incl_tax, 0))::DECIMAL(18, 2) AS new_incl_tax
FROM order_headers JOIN order_lines USING ({ORDER})
GROUP BY ALL
HAVING old_excl_tax IS DISTINCT FROM new_excl_tax OR old_incl_tax IS DISTINCT FROM new_incl_tax"""


def _build_rule_query(rule_name: str, table: str, failure_condition: str) -> str:
    return f"""
    SELECT '{rule_name}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ({failure_condition}) AS rows_failed
    FROM {table}"""


_INVALID_DISCOUNT_PCT = "discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100"
_INVALID_TAX_RATE = "tax_rate IS NULL OR tax_rate < 0 OR tax_rate > 100"
_EXCEEDS_ORDERED_QUANTITY = (
    "qty_ordered > 0 AND greatest(qty_invoiced, qty_delivered) > qty_ordered"
)
_MISSING_QUANTITY = (
    "qty_ordered IS NULL OR qty_invoiced IS NULL OR qty_delivered IS NULL"
)

RULE_VIOLATIONS = " UNION ALL ".join(
    [
        _build_rule_query("header_date", "order_headers", "issue_date IS NULL"),
        _build_rule_query("line_product", "order_lines", "product_id IS NULL"),
        _build_rule_query("line_quantity", "order_lines", _MISSING_QUANTITY),
        _build_rule_query(
            "line_price", "order_lines", "coalesce(unit_price_excl_tax, -1) < 0"
        ),
        _build_rule_query("line_overfilled", "order_lines", _EXCEEDS_ORDERED_QUANTITY),
        _build_rule_query(
            "list_price", "price_list_items", "coalesce(unit_price, -1) < 0"
        ),
        _build_rule_query(
            "line_discount", "order_line_discounts", _INVALID_DISCOUNT_PCT
        ),
        _build_rule_query(
            "header_discount", "order_header_discounts", _INVALID_DISCOUNT_PCT
        ),
        _build_rule_query("line_tax", "order_line_taxes", _INVALID_TAX_RATE),
        _build_rule_query("order_tax", "order_taxes", _INVALID_TAX_RATE),
    ]
)
