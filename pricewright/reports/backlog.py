"""The open backlog: lines that are neither fully invoiced nor fully delivered, in any division."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.codes import parse_codes
from pricewright.functions.conditions import first_matching_label, is_pending
from pricewright.functions.money import zero_if_null, total
from pricewright.operators.amounts import (
    NET,
    PRICE,
    is_discount_applicable,
    with_discount_pct,
)
from pricewright.operators.joins import lookup, union_all
from pricewright.operators.lines import join_orders, join_products
from pricewright.operators.prices import (
    has_price_drift,
    aggregate_price_ranges,
    select_ranked_list_items,
)
from pricewright.params import STANDARD_RUN
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_KEY,
    LINES,
    ORDER_KEY,
    ORDER_TAXES,
    PERCENT,
    PRICE_LISTS,
    TOTAL,
)
from pricewright.sources.book import Source, open_book

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"week": 7, "month": 30, "quarter": 90}


def pending_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return open lines with their remaining quantities to invoice and deliver, and uninvoiced value."""
    book = open_book(spark, source).require(LINES, HEADERS)
    qty_to_invoice = F.col("qty_ordered") - F.col("qty_invoiced")
    return join_orders(
        book[LINES].where(is_pending()), book[HEADERS], book, "left"
    ).select(
        *LINE_KEY,
        "product_id",
        "issue_date",
        qty_to_invoice.alias("qty_to_invoice"),
        (F.col("qty_ordered") - F.col("qty_delivered")).alias("qty_to_deliver"),
        (F.col(PRICE) * qty_to_invoice).cast(TOTAL).alias("open_value"),
    )


def pending_line_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the combined tax rate, line discount and header discount for each open line.

    The tax rate is null if the order has no tax rows; a run would then keep the stored unit tax.
    """
    book = open_book(spark, source).require(
        LINES, ORDER_TAXES, LINE_DISCOUNTS, HEADER_DISCOUNTS
    )
    rate_dfs = [
        book[ORDER_TAXES].select(
            *ORDER_KEY, zero_if_null("tax_rate").cast(PERCENT).alias("tax_rate")
        ),
        book[HEADER_DISCOUNTS]
        .where(is_discount_applicable())
        .select(*ORDER_KEY, "discount_pct"),
    ]
    sums = [
        F.sum("tax_rate").alias("tax_rate"),
        F.sum("discount_pct").alias("header_discount_pct"),
    ]
    order_rates = union_all(rate_dfs).groupBy(ORDER_KEY).agg(*sums)
    lines = join_orders(book[LINES].where(is_pending()), order_rates, book, "left")
    discount_cols = [
        zero_if_null(name).alias(name)
        for name in ("line_discount_pct", "header_discount_pct")
    ]
    return with_discount_pct(lines, book).select(*LINE_KEY, "tax_rate", *discount_cols)


def open_order_aging(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2026, 1, 1),
    price_lists: str = STANDARD_RUN.price_lists,
) -> DataFrame:
    """Aggregate open lines by division and age band, counting those that have drifted from list prices."""
    book = open_book(spark, source).require(LINES, HEADERS, PRICE_LISTS)
    price_ranges = aggregate_price_ranges(
        select_ranked_list_items(book[PRICE_LISTS], parse_codes(price_lists))
    )
    orders = (
        join_products(book[LINES].where(is_pending()), price_ranges, book, "left")
        .groupBy(ORDER_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_price_drift()).alias("drifted"),
            F.sum(NET).alias("net"),
        )
    )
    age = F.datediff(F.lit(as_of), "issue_date")
    bands = {
        "unknown": age.isNull(),
        **{band: age <= days for band, days in AGE_BANDS.items()},
    }
    return (
        lookup(orders, book[HEADERS], ORDER_KEY, "left")
        .groupBy("division_id", first_matching_label(bands, "older").alias("age_band"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("drifted").alias("drifted_lines"),
            total("net").alias("net_sum"),
        )
    )
