"""Expected results of the repricing runs, table extracts and drills, as plain SQL for DuckDB."""

from pricewright.operators.rules_sql import (
    AMOUNT_COLUMNS_SQL,
    LINE_KEY_SQL,
    ORDER,
    PRICE_KEY_SQL,
    REQUEST_ROWS,
    STANDARD_RUN,
    STANDARD_SCOPE,
    values_differ,
    select_open_lines,
    percent_of,
    run,
    targets,
)

RUN_SUMMARY = f"""
WITH {STANDARD_RUN}
SELECT coalesce(sum(differing), 0)::BIGINT AS target_lines,
    (SELECT count(*) FROM affected) AS affected_orders,
    count(*) AS step1_unit_price_updated,
    count(rate) AS step2_unit_tax_recalc,
    count(*) AS step3_unit_price_incl_tax,
    count(*) AS step4_gross_subtotal_excl,
    count(*) AS step5_gross_subtotal_incl,
    count(*) AS step6_7_line_discounts,
    count(*) AS step8_net_subtotal_excl,
    count(*) AS step9_net_subtotal_incl,
    count(*) AS step10_net_unit_price_excl,
    (SELECT count(*) FROM affected) AS step11_header_totals,
    (SELECT count(*) FROM order_line_discounts JOIN repriced USING ({LINE_KEY_SQL})) AS step12_discount_sync,
    (SELECT count(*) FROM order_header_discounts JOIN affected USING ({ORDER}) WHERE discount_pct > 0)
        AS step13_header_discounts,
    (SELECT count(*) FROM order_line_taxes JOIN repriced USING ({LINE_KEY_SQL})) AS step14_line_tax_base,
    (SELECT count(*) FROM order_line_taxes JOIN affected USING ({ORDER})) AS step15_line_tax_amount,
    (SELECT count(*) FROM order_taxes JOIN affected USING ({ORDER})) AS step16_header_tax_base,
    (SELECT count(*) FROM order_taxes JOIN affected USING ({ORDER})) AS step17_header_tax_amount,
    CASE WHEN count(*) = 0 THEN 'No pending lines to recalculate.' END AS message
FROM repriced"""

NOTHING_PENDING = """
SELECT max(issue_date) AS start_date, 'No pending lines to recalculate.' AS message
FROM order_headers"""

LINES_AFTER = f"WITH {STANDARD_RUN} SELECT * FROM lines_after"

HEADERS_AFTER = f"""
WITH {STANDARD_RUN}
SELECT {ORDER}, issue_date, price_list_id,
    coalesce(new_excl, total_excl_tax) AS total_excl_tax,
    coalesce(new_incl, total_incl_tax) AS total_incl_tax
FROM order_headers LEFT JOIN affected USING ({ORDER})"""

LINE_DISCOUNTS_AFTER = f"""
WITH {STANDARD_RUN}
SELECT {LINE_KEY_SQL}, discount_seq, discount_pct,
    coalesce(line_discount_excl_tax, discount_amount_excl_tax) AS discount_amount_excl_tax,
    coalesce(line_discount_incl_tax, discount_amount_incl_tax) AS discount_amount_incl_tax
FROM order_line_discounts LEFT JOIN repriced USING ({LINE_KEY_SQL})"""

HEADER_DISCOUNTS_AFTER = f"""
WITH {STANDARD_RUN},
summed AS (
    SELECT *, sum(discount_pct) FILTER (discount_pct > 0) OVER (PARTITION BY {ORDER}) AS pct
    FROM order_header_discounts)
SELECT {ORDER}, discount_seq, discount_pct,
    if(targets > 0 AND discount_pct > 0, {percent_of("new_excl", "pct")}, discount_amount_excl_tax)
        ::DECIMAL(18, 2) AS discount_amount_excl_tax,
    if(targets > 0 AND discount_pct > 0, {percent_of("new_incl", "pct")}, discount_amount_incl_tax)
        ::DECIMAL(18, 2) AS discount_amount_incl_tax
FROM summed LEFT JOIN affected USING ({ORDER})"""

LINE_TAXES_AFTER = f"""
WITH {STANDARD_RUN},
based AS (
    SELECT t.* REPLACE (coalesce(net_subtotal_excl_tax, taxable_amount) AS taxable_amount)
    FROM order_line_taxes t LEFT JOIN repriced USING ({LINE_KEY_SQL}))
SELECT {LINE_KEY_SQL}, tax_code, tax_rate, taxable_amount,
    if(targets > 0, {percent_of("taxable_amount", "tax_rate")}, tax_amount)::DECIMAL(18, 2) AS tax_amount
FROM based LEFT JOIN affected USING ({ORDER})"""

ORDER_TAXES_AFTER = f"""
WITH {STANDARD_RUN}
SELECT {ORDER}, tax_code, tax_rate, coalesce(new_excl, taxable_amount) AS taxable_amount,
    if(targets > 0, {percent_of("new_excl", "tax_rate")}, tax_amount)::DECIMAL(18, 2) AS tax_amount
FROM order_taxes LEFT JOIN affected USING ({ORDER})"""

TABLES_AFTER = {
    "order_lines": LINES_AFTER,
    "order_headers": HEADERS_AFTER,
    "order_line_discounts": LINE_DISCOUNTS_AFTER,
    "order_header_discounts": HEADER_DISCOUNTS_AFTER,
    "order_line_taxes": LINE_TAXES_AFTER,
    "order_taxes": ORDER_TAXES_AFTER,
}

FULL_REPRICE_TOTALS = f"""
WITH {run(targets("issue_date IS NOT NULL", "['4']"))}
SELECT {ORDER}, targets, new_excl AS total_excl_tax, new_incl AS total_incl_tax FROM affected"""

_SINGLE_ORDER_SCOPE = f"{STANDARD_SCOPE} AND order_number = '25-00000007'"
_SINGLE_PRODUCT_SCOPE = f"{STANDARD_SCOPE} AND product_id = 'PK-PALLET'"
_PRODUCT_TYPE_SCOPE = f"{STANDARD_SCOPE} AND product_type = 'SPARE'"

SINGLE_ORDER_LINES = f"""
WITH {run(targets(_SINGLE_ORDER_SCOPE))}
SELECT {LINE_KEY_SQL}, product_id, old_price, new_price, net_subtotal_excl_tax, net_subtotal_incl_tax
FROM repriced"""

SINGLE_PRODUCT_TOTALS = f"""
WITH {run(targets(_SINGLE_PRODUCT_SCOPE))}
SELECT {ORDER}, targets, total_excl_tax AS old_total, new_excl AS new_total
FROM affected JOIN order_headers USING ({ORDER})"""

PRODUCT_TYPE_LINES = f"""
WITH {run(targets(_PRODUCT_TYPE_SCOPE))}
SELECT {LINE_KEY_SQL}, product_id, old_price, new_price, net_subtotal_excl_tax, net_unit_price_excl_tax
FROM repriced"""


def _build_single_price_query(price_list_filter: str) -> str:
    targets_query = f"""
    SELECT o.*, price_list_id, unit_price AS new_price
    FROM ({select_open_lines()}) o JOIN price_list_items USING (product_id) WHERE {price_list_filter}
    QUALIFY row_number() OVER (PARTITION BY {LINE_KEY_SQL} ORDER BY {PRICE_KEY_SQL}, unit_price NULLS LAST) = 1
        AND {values_differ("unit_price_excl_tax", "unit_price")}"""
    return f"""
    WITH {run(targets_query)}
    SELECT {LINE_KEY_SQL}, product_id, old_price, new_price, price_list_id, net_subtotal_excl_tax
    FROM repriced"""


FIRST_LIST_LINES = _build_single_price_query("price_list_id IN ('4', '7')")
ASSIGNED_LIST_LINES = _build_single_price_query("price_list_id = assigned_list")

GUARDED_OUTCOMES = f"""
SELECT {LINE_KEY_SQL}, product_id, unit_price_excl_tax AS old_price, new_price,
    CASE WHEN coalesce(new_price, 0) <= 0 THEN 'no_price'
        WHEN old_price > 0 AND 2 * new_price > 3 * old_price THEN 'large_rise'
        WHEN 2 * new_price < old_price THEN 'large_cut'
        ELSE 'repriced' END AS outcome
FROM ({targets()})"""

_SECOND_RUN_CTES = run(targets(lines="lines_after"), "lines_after", "next_")

SECOND_RUN_LINES = f"""
WITH {STANDARD_RUN}, {_SECOND_RUN_CTES}
SELECT {LINE_KEY_SQL}, l.unit_price_excl_tax AS old_price, r.old_price AS first_price,
    r.new_price AS second_price, r.net_subtotal_excl_tax
FROM next_repriced r JOIN order_lines l USING ({LINE_KEY_SQL})"""

SERIAL_RUN_TOTALS = f"""
WITH {run(targets(_PRODUCT_TYPE_SCOPE, "['7', '4']"))}, {_SECOND_RUN_CTES}
SELECT {ORDER}, coalesce(a.targets, 0) AS on_demand_targets,
    coalesce(b.targets, 0) AS scheduled_targets,
    coalesce(b.new_excl, a.new_excl) AS total_excl_tax, true AS matches_lines
FROM affected a FULL JOIN next_affected b USING ({ORDER})"""

ONE_RUN_TOTALS = f"""
WITH {STANDARD_RUN} SELECT {ORDER}, targets, new_excl AS total_excl_tax FROM affected"""

UNCHANGED_CONTROL_TOTALS = f"""
WITH {STANDARD_RUN},
controls (table_name, row_count, amount) AS (
    SELECT 'order_lines', count(*), sum(net_subtotal_excl_tax) FROM order_lines
    UNION ALL SELECT 'order_headers', count(*), sum(total_excl_tax) FROM order_headers
    UNION ALL SELECT 'order_line_discounts', count(*), sum(discount_amount_excl_tax)
        FROM order_line_discounts
    UNION ALL SELECT 'order_header_discounts', count(*), sum(discount_amount_excl_tax)
        FROM order_header_discounts
    UNION ALL SELECT 'order_line_taxes', count(*), sum(tax_amount) FROM order_line_taxes
    UNION ALL SELECT 'order_taxes', count(*), sum(tax_amount) FROM order_taxes)
SELECT table_name, row_count, coalesce(amount, 0) AS amount_sum,
    EXISTS (FROM repriced) AS error_raised
FROM controls"""

MONTHLY_TOTALS = f"""
WITH {STANDARD_RUN}
SELECT date_trunc('month', issue_date)::DATE AS issue_month, sum(targets)::BIGINT AS targets,
    count(*) AS affected_orders, sum(new_excl) AS new_total
FROM affected JOIN order_headers USING ({ORDER}) GROUP BY ALL"""

REPLAYED_PRICES = f"""
WITH RECURSIVE
offered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY {LINE_KEY_SQL} ORDER BY requested_at, request_id) AS turn
    FROM ({REQUEST_ROWS})),
walk AS (
    SELECT DISTINCT {LINE_KEY_SQL}, 1::BIGINT AS turn, unit_price_excl_tax AS price, NULL::BIGINT AS set_by
    FROM offered
    UNION ALL
    SELECT {LINE_KEY_SQL}, turn + 1, if(is_target, winner, price), if(is_target, request_id, NULL)
    FROM (
        SELECT {LINE_KEY_SQL}, turn, price, request_id,
            bool_or({values_differ("price", "unit_price")}) AS is_target,
            first(unit_price ORDER BY list_rank, unit_price NULLS LAST)
                FILTER (price IS NULL OR {values_differ("price", "unit_price")}) AS winner
        FROM walk JOIN offered USING ({LINE_KEY_SQL}, turn) GROUP BY ALL))
SELECT {LINE_KEY_SQL}, first(price ORDER BY turn) AS old_price, last(price ORDER BY turn) AS final_price,
    count(set_by) AS times_repriced,
    last(set_by ORDER BY turn) FILTER (set_by IS NOT NULL) AS last_request_id
FROM walk GROUP BY ALL HAVING count(set_by) > 0"""

CHANGED_LINE_VALUES = f"""
WITH {STANDARD_RUN},
stored AS (
    FROM (SELECT {LINE_KEY_SQL}, unit_price_excl_tax, {AMOUNT_COLUMNS_SQL} FROM order_lines)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (unit_price_excl_tax, {AMOUNT_COLUMNS_SQL}))),
renewed AS (
    FROM (SELECT {LINE_KEY_SQL}, unit_price_excl_tax, {AMOUNT_COLUMNS_SQL} FROM repriced)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (unit_price_excl_tax, {AMOUNT_COLUMNS_SQL})))
SELECT {LINE_KEY_SQL}, column_name, old_value::DECIMAL(20, 4) AS old_value,
    new_value::DECIMAL(20, 4) AS new_value
FROM stored JOIN renewed USING ({LINE_KEY_SQL}, column_name) WHERE old_value IS DISTINCT FROM new_value"""

INVOICING_DOCUMENTS = f"""
WITH {STANDARD_RUN}
SELECT {ORDER}, issue_date, new_excl AS total_excl_tax,
    list(struct_pack(
        line_number, unit_price := unit_price_excl_tax, net := net_subtotal_excl_tax,
        repriced := coalesce(is_target, false)) ORDER BY line_number) AS line_items
FROM lines_after JOIN affected USING ({ORDER}) JOIN order_headers USING ({ORDER})
LEFT JOIN (SELECT {LINE_KEY_SQL}, true AS is_target FROM repriced) USING ({LINE_KEY_SQL})
GROUP BY ALL"""
