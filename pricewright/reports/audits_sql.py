"""The audits as plain SQL for DuckDB."""

from pricewright.operators.rules_sql import (
    LINE_KEY_SQL,
    ORDER,
    net_price,
    percent_of,
    multiply_rounded,
    with_rates,
)

_EXPECTED_AMOUNTS = {
    "unit_tax_amount": f"if(rate IS NULL, NULL, {percent_of('unit_price_excl_tax', 'rate')})",
    "unit_price_incl_tax": "round(coalesce(unit_price_excl_tax, 0) + coalesce(unit_tax_amount, 0), 2)",
    "gross_subtotal_excl_tax": multiply_rounded("unit_price_excl_tax", "qty_ordered"),
    "gross_subtotal_incl_tax": multiply_rounded("unit_price_incl_tax", "qty_ordered"),
    "line_discount_excl_tax": percent_of("gross_subtotal_excl_tax", "pct"),
    "line_discount_incl_tax": percent_of("gross_subtotal_incl_tax", "pct"),
    "net_subtotal_excl_tax": "ifnull(gross_subtotal_excl_tax, 0) - ifnull(line_discount_excl_tax, 0)",
    "net_subtotal_incl_tax": "ifnull(gross_subtotal_incl_tax, 0) - ifnull(line_discount_incl_tax, 0)",
    "net_unit_price_excl_tax": net_price(
        "unit_price_excl_tax", "line_discount_excl_tax"
    ),
}

_CHECKED_AMOUNTS = " UNION ALL ".join(f"""
    SELECT {LINE_KEY_SQL}, '{name}' AS column_name, {name} AS stored_value,
        ({formula})::DECIMAL(38, 2) AS expected_value
    FROM rated""" for name, formula in _EXPECTED_AMOUNTS.items())

LINE_AMOUNT_MISMATCHES = f"""
WITH rated AS ({with_rates("FROM order_lines")})
SELECT * FROM ({_CHECKED_AMOUNTS}) WHERE coalesce(stored_value, 0) <> expected_value"""


def _build_discount_mismatch_query(key: str, source_query: str) -> str:
    return f"""
    SELECT {key}, expected, count(*) AS row_count, sum(amount) AS row_sum,
        CASE WHEN count(*) > 1 AND bool_and(amount = expected) THEN 'whole_on_each'
            WHEN abs(sum(amount) - expected) <= 0.01 * count(*) THEN 'rounding'
            ELSE 'mismatch' END AS finding
    FROM (SELECT *, coalesce(discount_amount_excl_tax, 0) AS amount FROM ({source_query}))
    GROUP BY {key}, expected HAVING sum(amount) <> expected"""


LINE_DISCOUNT_MISMATCHES = _build_discount_mismatch_query(
    LINE_KEY_SQL,
    f"""
    SELECT *, coalesce(line_discount_excl_tax, 0) AS expected
    FROM order_lines JOIN order_line_discounts USING ({LINE_KEY_SQL})""",
)

HEADER_DISCOUNT_MISMATCHES = _build_discount_mismatch_query(
    ORDER,
    f"""
    SELECT *, {percent_of("net", "sum(discount_pct) OVER w")} AS expected
    FROM (SELECT {ORDER}, sum(net_subtotal_excl_tax) AS net FROM order_lines GROUP BY ALL)
    JOIN order_header_discounts USING ({ORDER})
    WHERE discount_pct > 0 WINDOW w AS (PARTITION BY {ORDER})""",
)

_IS_TAX_MISMATCH = """
    taxable_amount IS DISTINCT FROM expected_base OR tax_amount IS DISTINCT FROM expected_tax"""

LINE_TAX_MISMATCHES = f"""
SELECT t.*, if(l.line_number IS NULL, taxable_amount, net_subtotal_excl_tax) AS expected_base,
    {percent_of("expected_base", "tax_rate")} AS expected_tax, l.line_number IS NOT NULL AS line_exists
FROM order_line_taxes t LEFT JOIN order_lines l USING ({LINE_KEY_SQL}) WHERE {_IS_TAX_MISMATCH}"""

ORDER_TAX_MISMATCHES = f"""
SELECT t.*, total_excl_tax AS expected_base, {percent_of("total_excl_tax", "tax_rate")} AS expected_tax
FROM order_taxes t JOIN order_headers USING ({ORDER}) WHERE {_IS_TAX_MISMATCH}"""

TAX_DISCREPANCIES = f"""
SELECT {ORDER}, (total_incl_tax - total_excl_tax)::DECIMAL(38, 2) AS header_tax, order_tax, line_tax,
    greatest(header_tax, order_tax, line_tax) - least(header_tax, order_tax, line_tax) AS gap
FROM order_headers
LEFT JOIN (SELECT {ORDER}, sum(tax_amount) AS order_tax FROM order_taxes GROUP BY ALL)
    USING ({ORDER})
LEFT JOIN (SELECT {ORDER}, sum(tax_amount) AS line_tax FROM order_line_taxes GROUP BY ALL)
    USING ({ORDER})
WHERE gap > 0"""

_ORPHANS = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, {key}, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) GROUP BY {key}"""
    for child, parent, key in [
        ("order_lines", "order_headers", ORDER),
        ("order_taxes", "order_headers", ORDER),
        ("order_header_discounts", "order_headers", ORDER),
        ("order_line_discounts", "order_lines", LINE_KEY_SQL),
        ("order_line_taxes", "order_lines", LINE_KEY_SQL),
        ("order_lines", "products", "product_id"),
        ("price_list_items", "products", "product_id"),
    ]
)

MISSING_PARENTS = f"""
SELECT child_table, parent_table, {LINE_KEY_SQL}, product_id, child_rows FROM ({_ORPHANS})
WHERE parent_table <> 'products' OR product_id IS NOT NULL"""

_DUPLICATES = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{table}' AS table_name, {key}, {code}::VARCHAR AS row_code, count(*) AS row_count,
        count(DISTINCT [{value}]) AS distinct_values
    FROM {table} GROUP BY {key}, {code}"""
    for table, key, code, value in [
        ("price_list_items", "product_id", "price_list_id", "unit_price"),
        ("order_taxes", ORDER, "tax_code", "tax_rate"),
        ("order_line_taxes", LINE_KEY_SQL, "tax_code", "tax_rate"),
        ("order_header_discounts", ORDER, "discount_seq", "discount_pct"),
        ("order_line_discounts", LINE_KEY_SQL, "discount_seq", "discount_pct"),
    ]
)

DUPLICATE_KEYS = f"""
SELECT table_name, {LINE_KEY_SQL}, product_id, row_code, row_count, distinct_values FROM ({_DUPLICATES})
WHERE row_count > 1"""
