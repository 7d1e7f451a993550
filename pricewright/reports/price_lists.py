"""Conflict, coverage and what-if reports to review before selecting price lists for a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.codes import parse_codes
from pricewright.functions.conditions import holds, is_pending
from pricewright.functions.money import (
    fill_missing_price,
    extended_price,
    zero_if_null,
    prices_differ,
    total,
)
from pricewright.operators.amounts import PRICE
from pricewright.operators.joins import lookup, salted_lookup, union_all
from pricewright.operators.prices import (
    PRODUCT_KEY,
    get_lowest_prices,
    aggregate_price_ranges,
    select_ranked_list_items,
)
from pricewright.params import STANDARD_RUN
from pricewright.schema import LINES, PRICE_KEY, PRICE_LISTS, PRODUCTS
from pricewright.sources.book import Book, Source, open_book

_GRID_BLOCKS = 16


def price_list_conflicts(
    spark: SparkSession, source: Source, price_lists: str = STANDARD_RUN.price_lists
) -> DataFrame:
    """Return products with conflicting list prices, whose open lines would be repriced on every run.

    A null price is reported as -1. ``within_list`` is true if a single list contains conflicting prices.
    """
    book = open_book(spark, source).require(PRICE_LISTS, LINES)
    list_items = select_ranked_list_items(book[PRICE_LISTS], parse_codes(price_lists))
    conflicts = (
        list_items.withColumn("price", fill_missing_price("unit_price"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("list_rows"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .where(F.col("distinct_prices") > 1)
    )
    has_conflict = F.bool_or(F.col("low_price") < F.col("high_price")).alias(
        "within_list"
    )
    return (
        conflicts.join(
            aggregate_price_ranges(list_items, PRICE_KEY)
            .groupBy("product_id")
            .agg(has_conflict),
            "product_id",
        )
        .join(_count_pending_lines_by_product(book), "product_id", "left")
        .withColumn("pending_lines", zero_if_null("pending_lines"))
    )


def price_list_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count listed products, priced products and unpriced open lines per price list and product type.

    A product counts as priced if the list has a non-negative price for it.
    """
    book = open_book(spark, source).require(PRICE_LISTS, PRODUCTS, LINES)
    products = book[PRODUCTS].join(
        _count_pending_lines_by_product(book), "product_id", "left"
    )
    is_priced = holds(F.max("unit_price") >= 0).alias("is_priced")
    listed_products = book[PRICE_LISTS].groupBy(PRICE_KEY).agg(is_priced)
    coverage = lookup(listed_products, products, PRODUCT_KEY).select(
        "price_list_id",
        "product_type",
        "is_priced",
        F.when(F.col("is_priced"), -F.col("pending_lines")).alias("pending_lines"),
    )

    # Each list starts from the per-type totals and subtracts what it covers. For the cross join, types are
    # hashed into blocks and lists are replicated to every block, so no task has to hold all lists or all types.
    type_totals = products.groupBy("product_type").agg(
        F.count("*").alias("products"), F.sum("pending_lines").alias("pending_lines")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(_GRID_BLOCKS - 1))).alias("block")
    list_type_pairs = type_totals.withColumn(
        "block", F.pmod(F.hash("product_type"), F.lit(_GRID_BLOCKS))
    ).join(
        book[PRICE_LISTS]
        .select("price_list_id")
        .distinct()
        .select("price_list_id", block_ids),
        "block",
    )
    return (
        union_all([list_type_pairs, coverage])
        .groupBy("price_list_id", "product_type")
        .agg(
            F.sum("products").alias("product_count"),
            F.count("is_priced").alias("listed"),
            F.count_if("is_priced").alias("priced"),
            zero_if_null(F.sum("pending_lines")).alias("unpriced_lines"),
        )
    )


def price_list_what_if(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the gross value of covered open lines at stored and list prices, per list and division.

    Uses each list's lowest non-negative price for a product.
    """
    book = open_book(spark, source).require(LINES, PRICE_LISTS)
    prices = get_lowest_prices(book[PRICE_LISTS].where(F.col("unit_price") >= 0))
    # Lines with the same product, quantity and price round identically, so aggregate them before the join.
    group_cols = ["division_id", "qty_ordered", PRICE]
    line_groups = (
        book[LINES]
        .where(is_pending())
        .groupBy("product_id", *group_cols)
        .agg(F.count("*").alias("lines"))
    )
    line_count = F.col("lines")
    return (
        salted_lookup(
            line_groups,
            prices,
            PRODUCT_KEY,
            origin=book.unpatched[LINES],
            distinct_by=group_cols,
        )
        .groupBy("price_list_id", "division_id")
        .agg(
            F.sum(line_count).alias("covered_lines"),
            F.sum(line_count * prices_differ(PRICE, "unit_price").cast("int")).alias(
                "changed_lines"
            ),
            total(line_count * extended_price(PRICE, "qty_ordered")).alias("gross_now"),
            total(line_count * extended_price("unit_price", "qty_ordered")).alias(
                "gross_then"
            ),
        )
    )


def _count_pending_lines_by_product(book: Book) -> DataFrame:
    lines = book[LINES].where(is_pending())
    return lines.groupBy("product_id").agg(F.count("*").alias("pending_lines"))
