"""DuckDB SQL for the invoice model's labels and baseline ranking."""

from pricewright.operators.rules_sql import LINE_KEY_SQL, ORDER, IS_PENDING

LABELLED_LINES = f"""
SELECT {LINE_KEY_SQL}, count(posting_id) > 0 AS invoiced, coalesce(epoch(issue_date), -1e18) AS recency
FROM order_lines LEFT JOIN order_headers USING ({ORDER})
LEFT JOIN (
    FROM order_postings WHERE posting_type = 'invoice' AND qty > 0
        AND strftime(make_timestamp(epoch_us(posted_at)), '%Y-%m') = '2026-01') USING ({LINE_KEY_SQL})
WHERE {IS_PENDING} GROUP BY ALL"""
