"""Apply delivery and invoice postings to order lines so runs can identify which are still open."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import holds, is_pending
from pricewright.functions.money import checked_cast
from pricewright.operators.changes import VALID
from pricewright.operators.joins import build_prefilter, salted_lookup, join_aggregates
from pricewright.operators.postings import (
    QUANTITY_COLUMN_BY_TYPE,
    quantity_for_posting_type,
    posting_status,
)
from pricewright.schema import (
    COUNT,
    ID,
    LINE_KEY,
    LINES,
    MEASURE,
    POSTINGS,
    TEXT,
    Table,
    struct,
)
from pricewright.sources.scratch import materialize
from pricewright.sources.store import Draft, open_store

STATUS_NO_LINE = "no_line"

POSTED_LINES = LINES.extended(postings=COUNT)
APPLIED_POSTINGS = Table("applied_postings", struct(posting_id=ID))
QUARANTINED_POSTINGS = POSTINGS.extended("quarantined_postings", status=TEXT)


def stage_postings(draft: Draft, feed: DataFrame) -> dict[str, int]:
    """Apply each valid posting in ``feed`` to its line, skipping those already applied.

    Applied ids are published with the lines. Invalid and unmatched postings are quarantined and
    retried on every run, because a line can arrive after its posting.
    """
    book = draft.book
    candidate_postings = feed.unionByName(
        book[QUARANTINED_POSTINGS].drop("status")
    ).distinct()
    pending_postings = candidate_postings.join(
        book[APPLIED_POSTINGS], "posting_id", "left_anti"
    )
    pending_postings = materialize(
        pending_postings.withColumn("status", posting_status()), "postings"
    )
    is_valid = F.col("status") == VALID

    candidate_lines = build_prefilter(
        pending_postings, pending_postings.count(), LINE_KEY
    )(book[LINES])
    staged_lines = draft.patch(
        POSTED_LINES,
        _add_posted_quantities(candidate_lines, pending_postings.where(is_valid)),
    )
    joined_postings = salted_lookup(
        pending_postings,
        staged_lines.rows.select(*LINE_KEY, "postings"),
        LINE_KEY,
        "left",
    )
    is_applied = is_valid & F.col("postings").isNotNull()
    reason = F.when(is_valid, STATUS_NO_LINE).otherwise(F.col("status"))
    rejected_postings = joined_postings.where(~is_applied).withColumn("status", reason)
    quarantined = draft.replace(QUARANTINED_POSTINGS, rejected_postings)
    applied = draft.patch(
        APPLIED_POSTINGS,
        pending_postings.join(quarantined.rows, "posting_id", "left_anti"),
    )
    return {
        "posted_lines": staged_lines.count,
        "applied_postings": applied.count,
        "quarantined_postings": quarantined.count,
    }


def postings_merge(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish the lines with the source's postings applied and report the updated lines."""
    store = open_store(spark, source, root)
    commit = store.publish(partial(stage_postings, feed=store.book()[POSTINGS]))
    return store.written(POSTED_LINES, commit).select(
        *LINE_KEY,
        "postings",
        *QUANTITY_COLUMN_BY_TYPE.values(),
        holds(is_pending()).alias("is_pending"),
    )


def _add_posted_quantities(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the lines that have postings, with the posted quantities added. Null quantities stay null."""
    quantity_sums = [
        F.sum(quantity_for_posting_type(posting_type)).alias(posting_type)
        for posting_type in QUANTITY_COLUMN_BY_TYPE
    ]
    posted_lines = join_aggregates(
        lines,
        postings,
        LINE_KEY,
        F.count("*").alias("postings"),
        *quantity_sums,
        how="inner",
    )
    updated_quantities = {
        column: F.when(
            F.col(column).isNotNull(),
            checked_cast(F.col(column) + F.col(posting_type), column, MEASURE),
        )
        for posting_type, column in QUANTITY_COLUMN_BY_TYPE.items()
    }
    return posted_lines.withColumns(updated_quantities)
