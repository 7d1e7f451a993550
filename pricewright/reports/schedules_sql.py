"""DuckDB SQL implementation of the schedule backtest."""

from pricewright.operators.rules_sql import (
    VALID_CHANGES,
    VALID_POSTINGS,
    multiply_rounded,
)


def _price_after(predicate: str) -> str:
    """Build a SQL aggregate for a product's price after applying the changes matching ``predicate``."""
    return f"""CASE WHEN bool_or({predicate})
        THEN last(CASE WHEN change_type = 'set' THEN unit_price END ORDER BY changed_at, change_id)
            FILTER ({predicate})
        ELSE min(starting_price) END"""


OUTDATED_INVOICES = f"""
WITH invoices AS (
    SELECT schedule, posting_id, division_id, product_id, qty, posted_at,
        epoch_us(date_trunc(unit, make_timestamp(epoch_us(posted_at)))::TIMESTAMP) AS run_at
    FROM ({VALID_POSTINGS}),
        (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month')) AS schedules(schedule, unit)
    WHERE posting_type = 'invoice' AND qty > 0),
priced AS (
    SELECT schedule, division_id, qty,
        {_price_after("changed_at <= posted_at")} AS due_price,
        {_price_after("epoch_us(changed_at) <= run_at AND epoch_us(received_at) <= run_at")} AS run_price
    FROM invoices
    LEFT JOIN (
        SELECT product_id, min(unit_price) AS starting_price FROM price_list_items
        WHERE price_list_id = '4' AND unit_price >= 0 GROUP BY ALL) USING (product_id)
    LEFT JOIN (FROM ({VALID_CHANGES}) WHERE price_list_id = '4') USING (product_id)
    GROUP BY schedule, posting_id, division_id, qty)
SELECT schedule, division_id, count(*) AS invoices, count(*) FILTER (due_price <> run_price) AS outdated,
    sum({multiply_rounded("abs(due_price - run_price)", "qty")}) AS misbilled
FROM priced WHERE due_price IS NOT NULL AND run_price IS NOT NULL GROUP BY ALL"""
