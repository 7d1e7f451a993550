"""DuckDB reference queries defining the expected output of the price change and posting feed batch jobs."""

from pricewright.operators.rules_sql import (
    IS_LATE,
    LATEST_CHANGES,
    LINE_KEY_SQL,
    PRICE_KEY_SQL,
    IS_PENDING,
    VALID_CHANGES,
    VALID_POSTINGS,
    values_differ,
    select_open_lines,
    recalculate_lines,
    run,
    targets,
)

CHANGE_STATUSES = f"""
SELECT change_id,
    CASE WHEN price_list_id IS NULL OR product_id IS NULL THEN 'no_key'
        WHEN changed_at IS NULL THEN 'no_time'
        WHEN change_type IS NULL OR change_type NOT IN ('set', 'delete') THEN 'bad_type'
        WHEN unit_price < 0 THEN 'negative_price'
        ELSE 'valid' END AS status,
    count(*) AS deliveries, {IS_LATE} AS is_late
FROM price_changes GROUP BY ALL"""

MERGED_PRICE_LISTS = f"""
SELECT {PRICE_KEY_SQL}, unit_price, change_id FROM ({LATEST_CHANGES}) WHERE change_type = 'set'
UNION ALL
SELECT {PRICE_KEY_SQL}, unit_price, NULL FROM price_list_items ANTI JOIN ({VALID_CHANGES}) USING ({PRICE_KEY_SQL})"""

PRICE_PERIODS = f"""
WITH states AS (
    SELECT {PRICE_KEY_SQL}, NULL::TIMESTAMPTZ AS since, true AS listed, min(unit_price) AS unit_price
    FROM price_list_items GROUP BY {PRICE_KEY_SQL}
    UNION ALL
    SELECT {PRICE_KEY_SQL}, changed_at, change_type = 'set', if(change_type = 'set', unit_price, NULL)
    FROM ({VALID_CHANGES})
    QUALIFY change_id = max(change_id) OVER (PARTITION BY {PRICE_KEY_SQL}, changed_at)),
moves AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY {PRICE_KEY_SQL} ORDER BY since NULLS FIRST)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER w
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER w),
periods AS (
    SELECT *, lead(since) OVER (PARTITION BY {PRICE_KEY_SQL} ORDER BY since NULLS FIRST) AS valid_to
    FROM moves)
SELECT {PRICE_KEY_SQL},
    (row_number() OVER (PARTITION BY {PRICE_KEY_SQL} ORDER BY since NULLS FIRST))::INT AS period_number,
    unit_price, since AS valid_from, valid_to
FROM periods WHERE listed"""


def lines_at_changed_prices(changes_sql: str) -> str:
    """Build SQL for the lines repriced by ``changes_sql``, which must return at most one row per list and product."""
    targets_sql = f"""
    SELECT o.*, change_id, unit_price AS new_price
    FROM ({select_open_lines()}) o JOIN ({changes_sql}) USING (product_id)
    WHERE price_list_id = '4' AND change_type = 'set'
        AND {values_differ("unit_price_excl_tax", "unit_price")}"""
    return f"""
    SELECT {LINE_KEY_SQL}, product_id, old_price, new_price, change_id, net_subtotal_excl_tax
    FROM ({recalculate_lines(targets_sql)})"""


CHANGED_PRODUCT_LINES = lines_at_changed_prices(LATEST_CHANGES)

LINES_WITH_POSTINGS = f"""
    SELECT postings, l.* REPLACE (
        (qty_invoiced + coalesce(invoiced, 0))::DECIMAL(18, 4) AS qty_invoiced,
        (qty_delivered + coalesce(delivered, 0))::DECIMAL(18, 4) AS qty_delivered)
    FROM order_lines l LEFT JOIN (
        SELECT {LINE_KEY_SQL}, count(*) AS postings,
            sum(qty) FILTER (posting_type = 'invoice') AS invoiced,
            sum(qty) FILTER (posting_type = 'delivery') AS delivered
        FROM ({VALID_POSTINGS}) GROUP BY ALL) USING ({LINE_KEY_SQL})"""

POSTED_QUANTITIES = f"""
SELECT {LINE_KEY_SQL}, postings, qty_invoiced, qty_delivered, coalesce({IS_PENDING}, false) AS is_pending
FROM ({LINES_WITH_POSTINGS}) WHERE postings > 0"""

_SYNC_CTES = f"""
    posted AS ({LINES_WITH_POSTINGS}), merged AS ({MERGED_PRICE_LISTS}),
    {run(targets(lines="posted", items="merged"), "posted")}"""

SYNCHRONIZED_PRICES = (
    f"WITH {_SYNC_CTES} SELECT {LINE_KEY_SQL}, old_price, new_price FROM repriced"
)
SYNCHRONIZED_LINES = f"WITH {_SYNC_CTES} SELECT * FROM lines_after"
