"""Reports that detect errors by validating the feeds against the price lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.money import extended_price
from pricewright.operators.changes import (
    join_changes_as_of,
    valid_changes,
    with_initial_prices,
)
from pricewright.operators.joins import salted_lookup
from pricewright.operators.ordered import (
    next_non_null,
    prepare_ordered_rows,
    running_sum,
)
from pricewright.operators.postings import priced_invoices
from pricewright.operators.prices import PRODUCT_KEY
from pricewright.schema import (
    HEADERS,
    LINE_KEY,
    ORDER_KEY,
    POSTINGS,
    PRICE_CHANGES,
    PRICE_KEY,
    PRICE_LISTS,
    TOTAL,
)
from pricewright.session import run_concurrently
from pricewright.sources.book import Source, open_book


def price_change_outliers(
    spark: SparkSession, source: Source, factor: int = 3
) -> DataFrame:
    """Return price changes more than ``factor`` times above or below the product's median price.

    Most are misplaced decimal points. ``superseded_at`` is the timestamp of the next change.
    """
    book = open_book(spark, source).require(PRICE_CHANGES, PRICE_LISTS)
    changes, median_prices = run_concurrently(
        spark,
        lambda: _with_superseded_at(book[PRICE_CHANGES]),
        lambda: _compute_median_prices(book[PRICE_LISTS]),
    )
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    return (
        salted_lookup(
            changes,
            median_prices,
            PRODUCT_KEY,
            origin=book[PRICE_CHANGES],
            distinct_by=["change_id"],
        )
        .where((price > median_price * factor) | (price * factor < median_price))
        .select("change_id", *PRICE_KEY, price, median_price, "superseded_at")
    )


def billing_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices whose billed price differs from the order's list price as of posting time.

    The source's price lists must be a snapshot taken before its change feed starts.
    """
    book = open_book(spark, source).require(
        POSTINGS, HEADERS, PRICE_CHANGES, PRICE_LISTS
    )
    postings = book[POSTINGS]
    invoices = priced_invoices(postings).drop("posting_type", "received_at").distinct()
    order_price_lists = book[HEADERS].select(*ORDER_KEY, "price_list_id").dropna()
    invoices = salted_lookup(
        invoices,
        order_price_lists,
        ORDER_KEY,
        origin=postings,
        distinct_by=["posting_id"],
    )
    product_keys = postings.select("product_id").union(
        book[PRICE_CHANGES].select("product_id")
    )
    price_history = with_initial_prices(
        valid_changes(book[PRICE_CHANGES]),
        book[PRICE_LISTS].where(F.col("unit_price") >= 0),
    )
    billed_price = F.col("billed_price")
    list_price = F.col("change.unit_price")
    billing_gap = extended_price(billed_price - list_price, "qty").cast(TOTAL)
    return (
        join_changes_as_of(invoices, price_history, PRICE_KEY, product_keys)
        .where(billed_price != list_price)
        .select(
            "posting_id",
            *LINE_KEY,
            billed_price,
            list_price.alias("list_price"),
            billing_gap.alias("billing_gap"),
        )
    )


def _with_superseded_at(feed: DataFrame) -> DataFrame:
    changes = valid_changes(feed).distinct()
    ordered = prepare_ordered_rows(
        changes, PRICE_KEY, ["changed_at", "change_id"], feed.select(PRICE_KEY)
    )
    return ordered.scan(superseded_at=next_non_null(F.col("changed_at"))).rows


def _compute_median_prices(list_items: DataFrame) -> DataFrame:
    """Compute the exact lower median of each product's positive prices.

    The lower median is the lowest price with at least as many rows at or below it as above it.
    """
    row_count = F.col("count")
    price_counts = (
        list_items.where(F.col("unit_price") > 0)
        .groupBy("product_id", "unit_price")
        .count()
    )
    ranked = prepare_ordered_rows(
        price_counts, PRODUCT_KEY, ["unit_price"], list_items.select("product_id")
    ).scan(
        at_or_below=running_sum(row_count),
        at_or_above=running_sum(row_count, backwards=True),
    )
    upper_half = ranked.rows.where(
        F.col("at_or_below") >= F.col("at_or_above") - row_count
    )
    return upper_half.groupBy("product_id").agg(
        F.min("unit_price").alias("usual_price")
    )
