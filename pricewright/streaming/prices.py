"""Streaming jobs on the price change feed: current prices, daily counts and edit bursts (sessions)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.conditions import holds
from pricewright.functions.times import shift_timestamp, utc_day
from pricewright.operators.changes import CHANGE_FIELDS, latest_payload, valid_changes
from pricewright.operators.joins import semi_join, union_all
from pricewright.plans.price_feed import stage_quarantine
from pricewright.schema import (
    CODE,
    COUNT,
    DATE,
    FLAG,
    ID,
    TIMESTAMP,
    PRICE_CHANGES,
    PRICE_KEY,
    Table,
    struct,
)
from pricewright.session import run_concurrently
from pricewright.sources.book import Book
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.streaming.feeds import publish_batches, read_feed

BURST_GAP = timedelta(minutes=30)

RECEIVED_CHANGES = PRICE_CHANGES.extended("received_price_changes").by_week(
    "received_at"
)
CURRENT_PRICES = Table(
    "current_prices",
    struct(**CHANGE_FIELDS, change_count=COUNT),
    PRICE_KEY,
    unique=True,
).by_hash(PRICE_KEY)

_DAILY_KEY_FIELDS = {"price_list_id": CODE, "change_day": DATE}
_COUNT_COLUMNS = ["change_count", "deletions", "product_count", "late_changes"]
_START_OF_DAY = "timestamp_seconds(86400L * unix_date(change_day))"

DAILY_COUNTS = Table(
    "daily_price_change_counts",
    struct(**_DAILY_KEY_FIELDS, **dict.fromkeys(_COUNT_COLUMNS, COUNT)),
    list(_DAILY_KEY_FIELDS),
    unique=True,
).by_week(_START_OF_DAY)
COUNTED_MARKERS = Table(
    "counted_price_change_marks",
    struct(**_DAILY_KEY_FIELDS, change=ID, deleted=FLAG, late=FLAG, product=CODE),
).by_week(_START_OF_DAY)

GROUPED_EDITS = Table("grouped_price_edits", struct(**CHANGE_FIELDS)).by_week(
    "changed_at"
)
DAILY_BURSTS = Table(
    "daily_price_edit_bursts",
    struct(**CHANGE_FIELDS, change_day=DATE, started_at=TIMESTAMP, edits=COUNT),
    [*PRICE_KEY, "change_day"],
).by_week(_START_OF_DAY)
"""Bursts split at UTC midnight, each with its latest change; ``read_edit_bursts`` merges them across days."""


def start_price_stream(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert valid changes into ``CURRENT_PRICES`` and quarantine invalid ones.

    A deleted price is kept as a tombstone, so a late-arriving older change cannot restore it.
    """

    def upsert_prices(draft: Draft, batch_df: DataFrame) -> dict[str, int]:
        updates = valid_changes(batch_df).withColumn("change_count", F.lit(1))
        merged = (
            union_all(
                [
                    semi_join(draft.near(CURRENT_PRICES, updates), updates, PRICE_KEY),
                    updates,
                ]
            )
            .groupBy(PRICE_KEY)
            .agg(
                latest_payload().alias("latest"),
                F.sum("change_count").alias("change_count"),
            )
        )
        staged_prices, quarantine_metrics = run_concurrently(
            store.spark,
            lambda: draft.patch(CURRENT_PRICES, merged.select("*", "latest.*")),
            lambda: stage_quarantine(draft, batch_df),
        )
        return {"upserted_prices": staged_prices.count, **quarantine_metrics}

    return publish_batches(
        feed, store, RECEIVED_CHANGES, upsert_prices, every, ["change_id"]
    )


def start_daily_count_stream(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_COUNTS`` per price list and UTC change date.

    Each change expands to two marker rows, one for the change and one for its product. Only new
    markers increment the counts, so the distinct product count is exact.
    """
    null = F.lit(None)
    change_marker = ["change_id", "is_deleted", "is_late", null]
    product_marker = [null, null, null, "product_id"]
    markers = valid_changes(feed).select(
        "price_list_id",
        utc_day("changed_at").alias("change_day"),
        F.stack(F.lit(2), *change_marker, *product_marker).alias(
            "change", "deleted", "late", "product"
        ),
    )

    def update_counts(draft: Draft, batch_df: DataFrame) -> dict[str, int]:
        agg_exprs = [
            F.count("change"),
            F.count_if("deleted"),
            F.count("product"),
            F.count_if("late"),
        ]
        increments = (
            batch_df.groupBy(*_DAILY_KEY_FIELDS)
            .agg(*agg_exprs)
            .toDF(*DAILY_COUNTS.columns)
        )
        counts = union_all(
            [
                semi_join(
                    draft.near(DAILY_COUNTS, batch_df), batch_df, DAILY_COUNTS.key
                ),
                increments,
            ]
        )
        totals = counts.groupBy(*_DAILY_KEY_FIELDS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        return {"counted_days": draft.patch(DAILY_COUNTS, totals).count}

    return publish_batches(
        markers,
        store,
        COUNTED_MARKERS,
        update_counts,
        every,
        [*_DAILY_KEY_FIELDS, "change", "product"],
    )


def start_edit_burst_stream(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_BURSTS`` by sessionizing each price's edits with a maximum gap of ``BURST_GAP``.

    New edits are pre-aggregated into tumbling windows of that length, since edits in one window always
    belong to the same burst. The windows are then merged with that day's bursts. A price has at most
    48 windows and 48 bursts per day, however often it is edited.
    """

    def update_bursts(draft: Draft, batch_df: DataFrame) -> dict[str, int]:
        key = DAILY_BURSTS.key
        time_window = F.window("changed_at", f"{BURST_GAP.seconds} seconds")
        edits = batch_df.withColumns(
            {
                "change_day": utc_day("changed_at"),
                "started_at": F.col("changed_at"),
                "edits": F.lit(1),
            }
        )
        existing_bursts = semi_join(draft.near(DAILY_BURSTS, edits), edits, key)
        bursts = _merge_intervals(
            union_all([existing_bursts, _aggregate_intervals(edits, key, time_window)]),
            key,
        )
        return {"regrouped_bursts": draft.patch(DAILY_BURSTS, bursts).count}

    return publish_batches(
        valid_changes(feed), store, GROUPED_EDITS, update_bursts, every, ["change_id"]
    )


def read_edit_bursts(book: Book) -> DataFrame:
    """Read the bursts published by ``start_edit_burst_stream``, merging those that span midnight."""
    return _merge_intervals(book[DAILY_BURSTS], PRICE_KEY).selectExpr(
        *PRICE_KEY,
        "started_at",
        "changed_at AS ended_at",
        "edits",
        "change_id AS last_change_id",
        "unit_price AS settled_price",
    )


def stream_price_list_sync(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Return the latest change and the change count for every price in the feed."""
    store = open_store(spark, source, root)
    start_price_stream(store, read_feed(store, PRICE_CHANGES), every).awaitTermination()
    return store.book()[CURRENT_PRICES].select(
        *PRICE_KEY,
        "change_id",
        "changed_at",
        "is_deleted",
        "unit_price",
        "change_count",
    )


def stream_price_change_counts(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Count changes, deletions, distinct products and late arrivals per price list and day."""
    store = open_store(spark, source, root)
    start_daily_count_stream(
        store, read_feed(store, PRICE_CHANGES), every
    ).awaitTermination()
    return store.book()[DAILY_COUNTS]


def stream_price_edit_bursts(
    spark: SparkSession, source: str, root: str | None = None, every: str | None = None
) -> DataFrame:
    """Return each edit burst with its final price, so orders need repricing only once per burst."""
    store = open_store(spark, source, root)
    start_edit_burst_stream(
        store, read_feed(store, PRICE_CHANGES), every
    ).awaitTermination()
    return read_edit_bursts(store.book())


def _merge_intervals(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge edit intervals that overlap or are within ``BURST_GAP`` of each other."""
    window_spec = Window.partitionBy(*key).orderBy("started_at", "change_id")
    max_prev_end = F.max("changed_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = ~holds(
        F.col("started_at") <= shift_timestamp(max_prev_end, BURST_GAP)
    )
    sessionized = intervals.withColumn("opens", is_new_burst).withColumn(
        "burst", F.count_if("opens").over(window_spec)
    )
    return _aggregate_intervals(sessionized, key, F.col("burst"))


def _aggregate_intervals(
    intervals: DataFrame, key: Sequence[str], group_col: Column
) -> DataFrame:
    """Return one interval per key and ``group_col``, from the earliest ``started_at`` to the latest change."""
    agg_exprs = [F.min("started_at").alias("started_at"), F.sum("edits").alias("edits")]
    aggregated = intervals.groupBy(*key, group_col).agg(
        *agg_exprs, latest_payload().alias("last")
    )
    return aggregated.select(*key, "started_at", "edits", "last.*")
