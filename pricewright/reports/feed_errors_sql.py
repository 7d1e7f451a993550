"""DuckDB SQL equivalents of the feed error reports."""

from pricewright.operators.rules_sql import (
    LINE_KEY_SQL,
    ORDER,
    PRICE_KEY_SQL,
    VALID_CHANGES,
    VALID_POSTINGS,
    multiply_rounded,
)

OUTLIER_CHANGES = f"""
WITH usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM price_list_items WHERE unit_price > 0 GROUP BY ALL),
edits AS (
    SELECT *,
        lead(changed_at) OVER (PARTITION BY {PRICE_KEY_SQL} ORDER BY changed_at, change_id) AS superseded_at
    FROM ({VALID_CHANGES}))
SELECT change_id, {PRICE_KEY_SQL}, unit_price, usual_price, superseded_at
FROM edits JOIN usual USING (product_id)
WHERE change_type = 'set' AND (unit_price > 3 * usual_price OR 3 * unit_price < usual_price)"""

MISBILLED_INVOICES = f"""
WITH invoices AS (
    SELECT posting_id, {LINE_KEY_SQL}, {PRICE_KEY_SQL}, posted_at, qty, unit_price AS billed_price, starting_price
    FROM ({VALID_POSTINGS}) JOIN order_headers USING ({ORDER})
    LEFT JOIN (
        SELECT {PRICE_KEY_SQL}, min(unit_price) AS starting_price FROM price_list_items
        WHERE unit_price >= 0 GROUP BY ALL) USING ({PRICE_KEY_SQL})
    WHERE posting_type = 'invoice'),
priced AS (
    SELECT i.*,
        CASE WHEN change_id IS NULL THEN starting_price WHEN change_type = 'set' THEN unit_price END
            AS list_price
    FROM invoices i LEFT JOIN ({VALID_CHANGES}) c
        ON c.price_list_id = i.price_list_id AND c.product_id = i.product_id
        AND changed_at <= posted_at
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT posting_id, {LINE_KEY_SQL}, billed_price, list_price,
    {multiply_rounded("billed_price - list_price", "qty")} AS billing_gap
FROM priced WHERE billed_price <> list_price"""
