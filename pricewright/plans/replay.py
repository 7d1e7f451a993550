"""Replay queued run requests in order, applying each to the prices produced by the previous one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricewright.functions.money import is_overflow
from pricewright.operators.amounts import TAX_SIDES
from pricewright.operators.requests import apply_requests_sequentially
from pricewright.plans.reprice import (
    RECALCULATED_LINES,
    materialize_targets,
    log_prices,
    stage_tables,
)
from pricewright.schema import (
    BOOK_TABLES,
    COUNT,
    ID,
    LINE_DISCOUNTS,
    LINE_FIELDS,
    LINE_KEY,
    MEASURE,
    MONEY,
    REQUESTS,
    Table,
    struct,
)
from pricewright.sources.book import Book
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit

REQUESTS_PER_COMMIT = 256

APPLIED_REQUESTS = REQUESTS.extended("applied_requests")

_REPLAY_FIELDS = {"times_repriced": COUNT, "last_request_id": ID}
REPLAYED_LINES = RECALCULATED_LINES.extended(**_REPLAY_FIELDS)
REPLAY_LOG = Table(
    "replay_log",
    struct(
        **LINE_FIELDS,
        batch=COUNT,
        old_price=MEASURE,
        new_price=MEASURE,
        **_REPLAY_FIELDS,
    ),
)


class _PotentialOverflowError(Exception):
    """Raised when a request in a batch might overflow if run individually."""


def replay_requests(
    store: TableStore, queue: DataFrame, requests_per_commit: int = REQUESTS_PER_COMMIT
) -> list[Commit]:
    """Apply all pending requests in ``queue``, ordered by ``requested_at`` and then by id.

    Amounts depend on a line's final price, not earlier ones, so one recalculation per batch produces
    the same six tables as a full run per request. The tables are published together with the record
    of applied requests, so calling again resumes an interrupted replay.

    Batch size does not affect the result. A batch in which an amount could overflow, even at an
    intermediate price, is halved until it is safe or holds a single request. A request therefore fails
    exactly when its own run would, and all earlier requests are published. Returns the new commits.
    """
    commits, batch_size = [], requests_per_commit
    while True:
        try:
            commit = store.publish(partial(_stage_batch, queue=queue, size=batch_size))
        except _PotentialOverflowError as error:
            batch_size = error.args[0] // 2
            continue
        commits += [commit] if commit.written else []
        if commit.facts["replayed_requests"] < batch_size:
            return commits
        batch_size = min(2 * batch_size, requests_per_commit)


def request_replay(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Process the source's request queue and report every line targeted by any replay."""
    store = open_store(spark, source, root)
    replay_requests(store, store.book()[REQUESTS])
    return replayed_lines(store.book())


def replayed_lines(book: Book) -> DataFrame:
    """Return each line's original and final price, reprice count and last request id across all replays."""
    return (
        book[REPLAY_LOG]
        .groupBy(LINE_KEY)
        .agg(
            F.min_by("old_price", "batch").alias("old_price"),
            F.max_by("new_price", "batch").alias("final_price"),
            F.sum("times_repriced").alias("times_repriced"),
            F.max_by("last_request_id", "batch").alias("last_request_id"),
        )
    )


def _stage_batch(draft: Draft, queue: DataFrame, size: int) -> dict:
    pending_requests = queue.distinct().join(
        draft.book[APPLIED_REQUESTS], "request_id", "left_anti"
    )
    batch = draft.patch(
        APPLIED_REQUESTS,
        pending_requests.orderBy("requested_at", "request_id").limit(size),
    )
    facts = {"replayed_requests": batch.count}
    if not batch.count:
        return facts
    targets, target_count, book = materialize_targets(
        apply_requests_sequentially(batch.rows, draft.book.require(*BOOK_TABLES)),
        draft.book,
    )
    if not target_count:
        return facts
    if batch.count > 1 and _worst_case_overflows(draft, book, targets):
        raise _PotentialOverflowError(batch.count)
    facts |= stage_tables(draft, book, targets, REPLAYED_LINES)
    log_prices(draft, REPLAYED_LINES, REPLAY_LOG)
    return facts


def _worst_case_overflows(draft: Draft, book: Book, targets: DataFrame) -> bool:
    """Check for overflow with a dry run whose amounts are upper bounds for every request in the batch.

    Uses each line's peak price and absolute values, and adds discounts instead of subtracting them.
    """

    def force_decimal_sign(df: DataFrame, sign: int = 1) -> DataFrame:
        abs_columns = {
            field.name: F.abs(field.name)
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
        return df.withColumns(
            {
                name: column if sign > 0 else -column
                for name, column in abs_columns.items()
            }
        )

    worst_case_book = Book(
        book.spark,
        lambda table: force_decimal_sign(
            book[table], -1 if table is LINE_DISCOUNTS else 1
        ),
    )
    # Mid-batch, a line may keep its stored net amount while others are repriced, so totals include it too.
    null_net_columns = {
        f"net_subtotal_{side}": F.lit(None).cast(MONEY) for side in TAX_SIDES
    }
    worst_case_targets = force_decimal_sign(targets).withColumns(
        {"new_price": F.col("peak_price"), **null_net_columns}
    )
    dry_run_draft = draft.rehearsal()
    try:
        stage_tables(
            dry_run_draft, worst_case_book, worst_case_targets, RECALCULATED_LINES
        )
    except Exception as error:
        if not is_overflow(error):
            raise
        return True
    finally:
        dry_run_draft.discard()
    return False
