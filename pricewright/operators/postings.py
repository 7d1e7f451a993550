"""Validate delivery and invoice postings and track their effect on open line quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.conditions import first_matching_label, holds
from pricewright.operators.changes import VALID
from pricewright.operators.ordered import prepare_ordered_rows, running_sum
from pricewright.schema import LINE_KEY

# The line quantity column that each posting type increments.
QUANTITY_COLUMN_BY_TYPE = {"invoice": "qty_invoiced", "delivery": "qty_delivered"}


def posting_status() -> Column:
    """Return a feed row's rejection reason, or ``VALID``."""
    rejection_rules = {
        "no_quantity": F.col("qty").isNull(),
        "no_time": F.col("posted_at").isNull(),
        "bad_type": ~holds(F.col("posting_type").isin(*QUANTITY_COLUMN_BY_TYPE)),
    }
    return first_matching_label(rejection_rules, VALID)


def valid_postings(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows without deduplicating redelivered records."""
    return feed.where(posting_status() == VALID)


def priced_invoices(feed: DataFrame) -> DataFrame:
    """Return valid invoices with a non-null product and price, renaming the price to ``billed_price``."""
    invoices = valid_postings(feed).where(F.col("posting_type") == "invoice")
    priced = invoices.where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
    )
    return priced.withColumnRenamed("unit_price", "billed_price")


def quantity_for_posting_type(posting_type: str) -> Column:
    """Return a posting's quantity if it is of the given type, otherwise zero."""
    return F.when(F.col("posting_type") == posting_type, F.col("qty")).otherwise(0)


def line_closures(postings: DataFrame, feed: DataFrame) -> DataFrame:
    """Replay postings in time order to find when each line first closed and how often it reopened.

    ``postings`` must be deduplicated rows of ``feed`` that include the pending line's ordered,
    invoiced and delivered quantities from before any of the postings were applied.
    """
    running_sums = {
        posting_type: running_sum(quantity_for_posting_type(posting_type))
        for posting_type in QUANTITY_COLUMN_BY_TYPE
    }
    cumulative_postings = (
        prepare_ordered_rows(
            postings, LINE_KEY, ["posted_at", "posting_id"], feed.select(LINE_KEY)
        )
        .scan(**running_sums)
        .rows
    )

    def is_pending(invoiced: Column, delivered: Column) -> Column:
        fulfilled_qty = F.greatest(
            F.col("qty_invoiced") + invoiced, F.col("qty_delivered") + delivered
        )
        return fulfilled_qty < F.col("qty_ordered")

    pending_after = is_pending(
        *(F.col(posting_type) for posting_type in QUANTITY_COLUMN_BY_TYPE)
    )
    pending_before = is_pending(
        *(
            F.col(posting_type) - quantity_for_posting_type(posting_type)
            for posting_type in QUANTITY_COLUMN_BY_TYPE
        )
    )
    return cumulative_postings.groupBy(
        *LINE_KEY, "qty_ordered", *QUANTITY_COLUMN_BY_TYPE.values()
    ).agg(
        F.min(F.when(~pending_after, F.col("posted_at"))).alias("closed_at"),
        F.count_if(pending_after & ~pending_before).alias("reopenings"),
        is_pending(
            *(
                F.sum(quantity_for_posting_type(posting_type))
                for posting_type in QUANTITY_COLUMN_BY_TYPE
            )
        ).alias("is_pending"),
    )
