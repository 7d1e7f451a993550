"""Validation, deduplication and point-in-time lookups for the price change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.conditions import first_matching_label, holds
from pricewright.functions.times import shift_timestamp
from pricewright.operators.joins import union_all
from pricewright.operators.ordered import (
    next_non_null,
    prepare_ordered_rows,
    previous_non_null,
    running_max,
    running_sum,
)
from pricewright.operators.prices import get_lowest_prices
from pricewright.schema import (
    FLAG,
    ID,
    TIMESTAMP,
    MEASURE,
    POSITION,
    PRICE_FIELDS,
    PRICE_KEY,
)

VALID = "valid"
LATENESS_THRESHOLD = timedelta(hours=24)

# Field order matters: it is the sort order used to pick the latest change.
PAYLOAD_FIELDS = {
    "changed_at": TIMESTAMP,
    "change_id": ID,
    "is_deleted": FLAG,
    "unit_price": MEASURE,
}
CHANGE_FIELDS = {**PRICE_FIELDS, **PAYLOAD_FIELDS}


def change_status() -> Column:
    """Return a feed row's rejection reason, or ``VALID``. A null price is valid."""
    rejection_rules = {
        "no_key": F.col("price_list_id").isNull() | F.col("product_id").isNull(),
        "no_time": F.col("changed_at").isNull(),
        "bad_type": ~holds(F.col("change_type").isin("set", "delete")),
        "negative_price": F.col("unit_price") < 0,
    }
    return first_matching_label(rejection_rules, VALID)


def is_late() -> Column:
    """Return whether a feed row arrived more than ``LATENESS_THRESHOLD`` after its event time."""
    return holds(
        F.col("received_at") > shift_timestamp("changed_at", LATENESS_THRESHOLD)
    )


def valid_changes(feed: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``CHANGE_FIELDS``, ``is_late`` and ``extra_columns`` from valid feed rows, without deduplicating."""
    is_deleted = F.col("change_type") == "delete"
    return feed.where(change_status() == VALID).select(
        *PRICE_KEY,
        "changed_at",
        "change_id",
        is_deleted.alias("is_deleted"),
        F.when(~is_deleted, F.col("unit_price")).alias("unit_price"),
        is_late().alias("is_late"),
        *extra_columns,
    )


def latest_payload() -> Column:
    """Return an aggregate expression for the latest change's ``PAYLOAD_FIELDS``, ordered by time, then ID."""
    return F.max(F.struct(*PAYLOAD_FIELDS))


def latest_changes(
    changes: DataFrame, key: Sequence[str] = tuple(PRICE_KEY)
) -> DataFrame:
    """Return the latest change per key, in batch or streaming. Duplicates do not affect the result."""
    latest = changes.groupBy(*key).agg(latest_payload().alias("latest"))
    return latest.select(
        *key, *(f"latest.{name}" for name in PAYLOAD_FIELDS if name not in key)
    )


def filter_newer_changes(changes: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return the latest change per price list and product, if newer than any in ``last_seen`` for that key."""
    version = F.struct("changed_at", "change_id")
    high_water_marks = last_seen.select(*PRICE_KEY, version.alias("seen"))
    latest = latest_changes(changes).join(high_water_marks, PRICE_KEY, "left")
    return latest.where(F.col("seen").isNull() | (version > F.col("seen"))).drop("seen")


def with_initial_prices(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Union ``changes`` with the lowest price per list and product, as an initial change that sorts first."""
    return union_all(
        [changes, get_lowest_prices(items).withColumn("is_deleted", F.lit(False))]
    )


def price_periods(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history per list and product, starting from ``items``.

    Consecutive periods with the same price are merged.
    """
    state = F.struct("is_deleted", "unit_price")
    is_listed = ~F.col("is_deleted")
    deduplicated = latest_changes(
        with_initial_prices(changes, items), [*PRICE_KEY, "changed_at"]
    )
    transitions = (
        prepare_ordered_rows(
            deduplicated, PRICE_KEY, ["changed_at"], changes.select(PRICE_KEY)
        )
        .scan(before=previous_non_null(state))
        .where(~state.eqNullSafe(F.col("before")))
        .scan(
            valid_to=next_non_null(F.col("changed_at")),
            period=running_sum(is_listed.cast("int")),
        )
    )
    return transitions.rows.where(is_listed).select(
        *PRICE_KEY,
        F.col("period").cast(POSITION).alias("period_number"),
        "unit_price",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def join_changes_as_of(
    postings: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    skew_source: DataFrame,
    as_of_column: str = "posted_at",
    valid_from_column: str = "changed_at",
) -> DataFrame:
    """As-of join each posting to the latest ``change`` for its key in effect at ``as_of_column``.

    A change takes effect at the timestamp in ``valid_from_column``. Postings must be distinct and have
    non-null keys. Both sides are unioned into one timeline and changes are forward-filled, so the cost
    of a hot key scales with its rows rather than its row pairs. ``skew_source`` is used to detect hot
    keys on either side; see ``prepare_ordered_rows``.
    """
    updates = changes.groupBy(*key, F.col(valid_from_column).alias(as_of_column)).agg(
        latest_payload().alias("effect")
    )
    # Changes have a null posting_id, so they sort before postings with the same timestamp.
    timeline = prepare_ordered_rows(
        union_all([postings, updates]), key, [as_of_column, "posting_id"], skew_source
    )
    forward_filled = timeline.scan(change=running_max(F.col("effect"))).rows
    return forward_filled.where(F.col("posting_id").isNotNull()).drop("effect")
