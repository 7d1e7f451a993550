"""Single-pass price drift summaries whose memory use does not grow with the order book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import is_pending
from pricewright.functions.times import month_label
from pricewright.operators.amounts import PRICE
from pricewright.operators.joins import lookup
from pricewright.operators.lines import join_products
from pricewright.operators.prices import (
    PRODUCT_KEY,
    has_price_drift,
    get_lowest_prices,
    aggregate_price_ranges,
)
from pricewright.operators.targets import (
    TARGET_TABLES,
    find_mispriced_lines,
    get_open_lines,
)
from pricewright.params import STANDARD_RUN, FULL_REPRICE_PARAMS, RepriceParams
from pricewright.reports.impact import SUBTOTAL_LABEL
from pricewright.schema import (
    LINE_KEY,
    LINES,
    ORDER_KEY,
    PRICE_KEY,
    PRICE_LISTS,
    PRODUCTS,
)
from pricewright.sources.book import Source, open_book
from pricewright.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def drift_quantiles(
    spark: SparkSession,
    source: Source,
    price_list: str = "4",
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles of ``list price / stored price - 1`` for open lines, by division.

    Only positive prices are considered. If the list has several for a product, the lowest is used.
    """
    book = open_book(spark, source).require(LINES, PRICE_LISTS)
    list_price = F.col("unit_price")
    stored_price = F.col(PRICE)
    items = book[PRICE_LISTS].where(
        (F.col("price_list_id") == price_list) & (list_price > 0)
    )
    lines = join_products(
        book[LINES].where(is_pending() & (stored_price > 0)),
        get_lowest_prices(items),
        book,
    )
    drift = list_price.cast("double") / stored_price.cast("double") - 1
    quantiles = F.percentile_approx(
        drift, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lines.groupBy("division_id")
        .agg(F.count("*").alias("line_count"), quantiles.alias("drift"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "division_id", "line_count", F.inline(F.arrays_zip("percentile", "drift"))
        )
        .select("division_id", "percentile", "line_count", "drift")
    )


def approx_drift_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines each price list would affect, and estimate the distinct orders and products.

    Returns one row per list and issue month, plus an 'ALL' months row per list from the merged sketches.
    """
    book = open_book(spark, source).require(*TARGET_TABLES)
    price_ranges = aggregate_price_ranges(book[PRICE_LISTS], PRICE_KEY)
    known_product_ranges = lookup(
        price_ranges, book[PRODUCTS], PRODUCT_KEY, "left_semi"
    )
    lines = get_open_lines(book, FULL_REPRICE_PARAMS).select(
        *LINE_KEY,
        "product_id",
        PRICE,
        month_label("issue_date").alias("issue_month"),
        F.xxhash64(*ORDER_KEY).alias("orders"),
        F.xxhash64("product_id").alias("products"),
    )
    sketch_cols = ("orders", "products")
    monthly_sketches = (
        join_products(lines, known_product_ranges, book)
        .where(has_price_drift())
        .groupBy("price_list_id", "issue_month")
        .agg(
            F.count("*").alias("lines"),
            *(F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in sketch_cols),
        )
    )
    return (
        monthly_sketches.withColumn(
            "issue_month", F.explode(F.array("issue_month", F.lit(SUBTOTAL_LABEL)))
        )
        .groupBy("price_list_id", "issue_month")
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in sketch_cols
            ),
        )
    )


def frequent_mispriced_products(
    spark: SparkSession,
    source: Source,
    params: RepriceParams = STANDARD_RUN,
    percent: int = 1,
) -> DataFrame:
    """Return the products that account for at least ``percent`` percent of a run's target lines.

    Callers should treat ``approx_targets`` as an estimate, although it is currently exact: counts are
    partially aggregated before the shuffle, which is cheap compared with finding the targets.
    """
    targets = find_mispriced_lines(
        open_book(spark, source).where(params.order_filter()), params
    )
    counts = targets.groupBy("product_id").agg(F.count("*").alias("approx_targets"))
    counts = materialize(counts, "product-counts")
    shares = counts.withColumn(
        "total_targets", counts.agg(F.sum("approx_targets")).scalar()
    )
    return shares.where(
        F.col("approx_targets") * 100 >= F.col("total_targets") * percent
    )
