"""Streaming jobs on deliveries and invoices: line closure tracking and stale invoice price detection.

A late row can change any earlier result for its line or product, so both jobs need that key's
history. It is stored in a table rather than in streaming state, where a hot key would have to fit
in a single task. Each batch recomputes only the affected keys and deduplicates their redelivered
rows as it does so, which keeps these streams stateless.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.conditions import holds, is_pending
from pricewright.functions.times import shift_timestamp
from pricewright.operators.changes import (
    PAYLOAD_FIELDS,
    join_changes_as_of,
    valid_changes,
)
from pricewright.operators.joins import semi_join, salted_lookup, union_all
from pricewright.operators.postings import (
    line_closures,
    priced_invoices,
    valid_postings,
)
from pricewright.operators.prices import PRODUCT_KEY
from pricewright.schema import (
    CODE,
    COUNT,
    FLAG,
    ID,
    TIMESTAMP,
    LINE_FIELDS,
    LINE_KEY,
    LINES,
    MEASURE,
    POSTINGS,
    PRICE_CHANGES,
    Table,
    struct,
)
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit
from pricewright.streaming.feeds import publish_batches, read_feed

LOOKBACK_WINDOW = timedelta(hours=168)

LINE_MOVEMENTS = Table(
    "line_movements",
    struct(
        posting_id=ID,
        **LINE_FIELDS,
        posting_type=CODE,
        qty=MEASURE,
        posted_at=TIMESTAMP,
    ),
).by_hash(LINE_KEY)
STARTING_QUANTITIES = Table(
    "starting_quantities",
    struct(
        **LINE_FIELDS, qty_ordered=MEASURE, qty_invoiced=MEASURE, qty_delivered=MEASURE
    ),
).by_hash(LINE_KEY)
LINE_CLOSURES = Table(
    "line_closures",
    struct(**LINE_FIELDS, closed_at=TIMESTAMP, reopenings=COUNT, is_pending=FLAG),
    LINE_KEY,
    unique=True,
)

_INVOICE_FIELDS = {
    "posting_id": ID,
    "product_id": CODE,
    "posted_at": TIMESTAMP,
    "billed_price": MEASURE,
}

BILLING_EVENTS = Table(
    "billing_events", struct(**_INVOICE_FIELDS, **PAYLOAD_FIELDS)
).by_week("coalesce(posted_at, changed_at)")
"""The union of invoices and price changes; each row populates only the columns of its event type."""

INVOICE_VERDICTS = Table(
    "invoice_verdicts",
    struct(**_INVOICE_FIELDS, change_id=ID, list_price=MEASURE, is_stale=FLAG),
    ["posting_id"],
    unique=True,
)


def start_line_closure_stream(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LINE_CLOSURES`` for the lines that are pending in the store's input.

    Input quantities are snapshotted at the first batch and remain the baseline, even if a batch job
    or a new extract later applies the same postings to the lines.
    """

    def replay_postings(draft: Draft, new: DataFrame) -> dict[str, int]:
        if not draft.location(STARTING_QUANTITIES).base:
            draft.replace(
                STARTING_QUANTITIES, store.book(Commit())[LINES].where(is_pending())
            )
        stored_movements, quantities = (
            draft.near(table, new) for table in (LINE_MOVEMENTS, STARTING_QUANTITIES)
        )
        history = semi_join(stored_movements, new, LINE_KEY).distinct()
        postings = salted_lookup(
            history,
            quantities,
            LINE_KEY,
            origin=stored_movements,
            distinct_by=["posting_id"],
        )
        closures = line_closures(postings, stored_movements)
        return {"replayed_lines": draft.patch(LINE_CLOSURES, closures).count}

    movements = valid_postings(feed).select(LINE_MOVEMENTS.columns)
    return publish_batches(movements, store, LINE_MOVEMENTS, replay_postings, every)


def start_invoice_validation_stream(
    store: TableStore,
    postings: DataFrame,
    price_changes: DataFrame,
    price_list: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``INVOICE_VERDICTS``, flagging an invoice as stale if its product's latest change in
    ``price_list`` falls within the preceding ``LOOKBACK_WINDOW`` and set a price other than the one billed.

    A late-arriving change can raise or retract an alert on an earlier invoice.
    """
    invoices = priced_invoices(postings).where(F.col("qty") > 0)
    changes = valid_changes(price_changes.where(F.col("price_list_id") == price_list))
    events = union_all(
        [
            invoices.select(*_INVOICE_FIELDS),
            changes.select("product_id", *PAYLOAD_FIELDS),
        ]
    )
    return publish_batches(events, store, BILLING_EVENTS, _validate_invoices, every)


def stream_line_closure(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Return when each open line with postings became ineligible for repricing, and whether it reopened."""
    store = open_store(spark, source, root)
    start_line_closure_stream(
        store, read_feed(store, POSTINGS), every
    ).awaitTermination()
    return store.book()[LINE_CLOSURES]


def stream_stale_invoice_alerts(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    price_list: str = "4",
    every: str | None = None,
) -> DataFrame:
    """Return the invoices whose billed price does not reflect a price change from the preceding week."""
    store = open_store(spark, source, root)
    feeds = [read_feed(store, table) for table in (POSTINGS, PRICE_CHANGES)]
    start_invoice_validation_stream(store, *feeds, price_list, every).awaitTermination()
    return store.book()[INVOICE_VERDICTS].where("is_stale").drop("is_stale")


def _validate_invoices(draft: Draft, new: DataFrame) -> dict[str, int]:
    """Validate each product's invoices within the time range that the new events can affect."""
    posted_at = F.col("posted_at")
    changed_at = F.col("changed_at")
    time_ranges = new.groupBy("product_id").agg(
        F.min(F.coalesce(posted_at, changed_at)).alias("since"),
        F.max(
            F.coalesce(posted_at, shift_timestamp(changed_at, LOOKBACK_WINDOW))
        ).alias("until"),
    )
    since, until = F.col("since"), F.col("until")
    # A change affects at most one weekly partition ahead, and an invoice looks back at most one.
    candidates, history = (
        draft.parts(BILLING_EVENTS, _explode_adjacent_weeks(new, offset))
        for offset in (0, -1)
    )
    invoices = salted_lookup(
        candidates, time_ranges, PRODUCT_KEY, origin=history
    ).where(posted_at.between(since, until))
    invoices = invoices.select(*_INVOICE_FIELDS).distinct()
    changes = salted_lookup(history, time_ranges, PRODUCT_KEY).where(
        changed_at.between(shift_timestamp(since, -LOOKBACK_WINDOW), until)
    )

    change = F.col("change")
    is_recent = change["changed_at"] >= shift_timestamp(posted_at, -LOOKBACK_WINDOW)
    results = join_changes_as_of(
        invoices, changes, PRODUCT_KEY, history.select("product_id")
    ).withColumns(
        {
            "change_id": change["change_id"],
            "list_price": change["unit_price"],
            "is_stale": holds(
                is_recent & (change["unit_price"] != F.col("billed_price"))
            ),
        }
    )
    return {"judged_invoices": draft.patch(INVOICE_VERDICTS, results).count}


def _explode_adjacent_weeks(events: DataFrame, start_offset: int) -> DataFrame:
    """Explode each event into the partition IDs from ``week + start_offset`` through ``week + 1``."""
    week = F.expr(BILLING_EVENTS.part)
    return events.select(F.explode(F.sequence(week + start_offset, week + 1)))
