"""Reference batch SQL (DuckDB) for each stream's expected output once its feed is fully processed."""

from pricewright.operators.rules_sql import (
    IS_LATE,
    IS_LATEST,
    LINE_KEY_SQL,
    ORDER,
    PRICE_KEY_SQL,
    IS_PENDING,
    REQUEST_ORDERS,
    VALID_CHANGES,
    VALID_POSTINGS,
)
from pricewright.plans.feeds_sql import lines_at_changed_prices

CURRENT_PRICES = f"""
SELECT {PRICE_KEY_SQL}, change_id, changed_at, change_type = 'delete' AS is_deleted,
    if(change_type = 'set', unit_price, NULL) AS unit_price,
    count(*) OVER (PARTITION BY {PRICE_KEY_SQL}) AS change_count
FROM ({VALID_CHANGES}) QUALIFY {IS_LATEST}"""

STREAM_REPRICED_LINES = lines_at_changed_prices(f"""
    SELECT * FROM ({VALID_CHANGES}) WHERE change_type = 'set' AND unit_price IS NOT NULL
    QUALIFY {IS_LATEST}""")

DAILY_COUNTS = f"""
SELECT price_list_id, make_timestamp(epoch_us(changed_at))::DATE AS change_day,
    count(*) AS change_count, count(*) FILTER (change_type = 'delete') AS deletions,
    count(DISTINCT product_id) AS product_count, count(*) FILTER ({IS_LATE}) AS late_changes
FROM ({VALID_CHANGES}) GROUP BY ALL"""

EDIT_BURSTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER w AS gap
    FROM ({VALID_CHANGES}) WINDOW w AS (PARTITION BY {PRICE_KEY_SQL} ORDER BY changed_at, change_id)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER w AS burst
    FROM gaps WINDOW w AS (PARTITION BY {PRICE_KEY_SQL} ORDER BY changed_at, change_id))
SELECT {PRICE_KEY_SQL}, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS edits,
    last(change_id ORDER BY changed_at, change_id) AS last_change_id,
    last(if(change_type = 'set', unit_price, NULL) ORDER BY changed_at, change_id) AS settled_price
FROM numbered GROUP BY {PRICE_KEY_SQL}, burst"""

LINE_CLOSURES = f"""
WITH states AS (
    SELECT {LINE_KEY_SQL}, posted_at, posting_id,
        qty_invoiced + sum(if(posting_type = 'invoice', qty, 0)) OVER w < qty_ordered
        AND qty_delivered + sum(if(posting_type = 'delivery', qty, 0)) OVER w < qty_ordered AS is_open
    FROM ({VALID_POSTINGS}) JOIN order_lines USING ({LINE_KEY_SQL}) WHERE {IS_PENDING}
    WINDOW w AS (PARTITION BY {LINE_KEY_SQL} ORDER BY posted_at, posting_id)),
steps AS (
    SELECT *, lag(is_open, 1, true) OVER (PARTITION BY {LINE_KEY_SQL} ORDER BY posted_at, posting_id) AS was_open
    FROM states)
SELECT {LINE_KEY_SQL}, min(posted_at) FILTER (NOT is_open) AS closed_at,
    count(*) FILTER (is_open AND NOT was_open) AS reopenings,
    last(is_open ORDER BY posted_at, posting_id) AS is_pending
FROM steps GROUP BY ALL"""

STALE_INVOICES = f"""
SELECT posting_id, product_id, posted_at, p.unit_price AS billed_price, change_id,
    c.unit_price AS list_price
FROM ({VALID_POSTINGS}) p JOIN ({VALID_CHANGES}) c USING (product_id)
WHERE posting_type = 'invoice' AND qty > 0 AND price_list_id = '4'
    AND epoch_us(posted_at) - epoch_us(changed_at) BETWEEN 0 AND 168 * 3600000000
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type = 'set' AND c.unit_price <> p.unit_price"""

REQUEST_PREVIEWS = f"SELECT request_id, {ORDER}, targets FROM ({REQUEST_ORDERS})"
