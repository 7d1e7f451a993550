"""Backtest repricing schedules against the feeds to help choose a repricing frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.money import extended_price, total
from pricewright.functions.times import utc_day, utc_midnight
from pricewright.operators.changes import (
    join_changes_as_of,
    valid_changes,
    with_initial_prices,
)
from pricewright.operators.postings import valid_postings
from pricewright.operators.prices import PRODUCT_KEY
from pricewright.schema import POSTINGS, PRICE_CHANGES, PRICE_LISTS
from pricewright.sources.book import Source, open_book

# Each schedule maps a date to its latest run date on or before it. Runs start at midnight UTC.
SCHEDULES = {
    "daily": lambda day: day,
    "weekly": lambda day: F.trunc(day, "week"),
    "monthly": lambda day: F.trunc(day, "month"),
}


def schedule_backtest(
    spark: SparkSession, source: Source, price_list: str = "4"
) -> DataFrame:
    """Count the invoices that would have used a stale list price, per schedule and division.

    Compares the price in effect when an invoice was posted with the price known to the latest run,
    which excludes changes that took effect or arrived after that run. Invoices missing either price
    are dropped, and ``misbilled`` is the sum of the absolute billing errors. The source's price lists
    must predate its change feed.
    """
    book = open_book(spark, source).require(POSTINGS, PRICE_CHANGES, PRICE_LISTS)
    book = book.where(
        F.col("price_list_id") == price_list, [PRICE_CHANGES, PRICE_LISTS]
    )
    invoices_df = (
        valid_postings(book[POSTINGS])
        .where("posting_type = 'invoice' AND qty > 0 AND product_id IS NOT NULL")
        .select("posting_id", "division_id", "product_id", "qty", "posted_at")
        .distinct()
    )
    changes_df = valid_changes(
        book[PRICE_CHANGES], F.greatest("changed_at", "received_at").alias("known_at")
    )
    price_history_df = with_initial_prices(
        changes_df, book[PRICE_LISTS].where(F.col("unit_price") >= 0)
    )
    product_keys_df = (
        book[POSTINGS]
        .select("product_id")
        .union(book[PRICE_CHANGES].select("product_id"))
    )

    def join_price_as_of(
        df: DataFrame, price_col: str, as_of_col: str, effective_col: str
    ) -> DataFrame:
        joined_df = join_changes_as_of(
            df, price_history_df, PRODUCT_KEY, product_keys_df, as_of_col, effective_col
        )
        return (
            joined_df.withColumn(price_col, F.col("change.unit_price"))
            .drop("change")
            .dropna(subset=price_col)
        )

    last_runs = F.array(
        *(
            utc_midnight(last_run(utc_day("posted_at")))
            for last_run in SCHEDULES.values()
        )
    )
    schedule_runs = F.explode(
        F.map_from_arrays(F.lit(list(SCHEDULES)), last_runs)
    ).alias("schedule", "run_at")
    priced_invoices_df = join_price_as_of(
        invoices_df, "due_price", "posted_at", "changed_at"
    )
    price_error = F.abs(F.col("due_price") - F.col("run_price"))
    return (
        join_price_as_of(
            priced_invoices_df.select("*", schedule_runs),
            "run_price",
            "run_at",
            "known_at",
        )
        .groupBy("schedule", "division_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(price_error > 0).alias("outdated"),
            total(extended_price(price_error, "qty")).alias("misbilled"),
        )
    )
