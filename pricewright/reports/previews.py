"""Dry-run reports: which lines a run would reprice, at what price, and which it would skip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.codes import normalize_code, is_in_codes
from pricewright.functions.conditions import first_matching_label, holds, is_pending
from pricewright.functions.money import (
    extended_price,
    zero_if_null,
    prices_differ,
    total,
)
from pricewright.operators.amounts import NET, PRICE, with_discount_pct, with_tax_rate
from pricewright.operators.joins import lookup, salted_lookup, union_all
from pricewright.operators.lines import join_orders, join_products
from pricewright.operators.prices import (
    PRODUCT_KEY,
    PriceCandidates,
    has_price_drift,
    aggregate_price_ranges,
    with_candidate_counts,
)
from pricewright.operators.targets import (
    TARGET_TABLES,
    get_products_in_scope,
    find_targets,
    list_rows,
    find_mispriced_lines,
    get_open_lines,
)
from pricewright.params import STANDARD_RUN, PriceRule, RepriceParams
from pricewright.schema import (
    HEADERS,
    LINE_KEY,
    LINES,
    MEASURE,
    ORDER_KEY,
    PRICE_KEY,
    PRICE_LISTS,
    PRODUCTS,
)
from pricewright.sources.book import Book, Source, open_book
from pricewright.sources.scratch import materialize

# A line only ever has its stored price or one of two candidates, so a price repeats within three runs.
_CYCLE_DETECTION_RUNS = 3

# Caps the size of the array exploded to replicate a line once per duplicate price list row.
_REPLICATION_CHUNK_SIZE = 10_000


def target_lines(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Return each target line once per price list row with a different price."""
    book = _open_book_for_full_comparison(spark, source, params).where(
        params.order_filter()
    )
    # Deduplicate price list rows before the comparison and re-expand them only where the price differs.
    list_prices = (
        list_rows(book, params)
        .groupBy(*PRICE_KEY, F.col("unit_price").alias("list_price"))
        .count()
        .withColumn(
            "before",
            F.explode(
                F.sequence(F.lit(0), F.col("count") - 1, F.lit(_REPLICATION_CHUNK_SIZE))
            ),
        )
        .withColumn(
            "copies",
            F.least(F.col("count") - F.col("before"), F.lit(_REPLICATION_CHUNK_SIZE)),
        )
    )
    in_scope_prices = lookup(
        list_prices, get_products_in_scope(book, params), PRODUCT_KEY, "left_semi"
    )
    return (
        join_products(get_open_lines(book, params), in_scope_prices, book)
        .where(prices_differ(PRICE, "list_price"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *LINE_KEY,
            "product_id",
            F.col(PRICE).alias("stored_price"),
            "price_list_id",
            "list_price",
        )
    )


def target_lines_ignoring_case(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Find target lines, ignoring case and trailing spaces in codes as many databases do.

    ``found_exactly`` is false for lines that a run's exact matching would miss. Lines are still
    joined to headers on the exact key.
    """
    book = _open_book_for_full_comparison(spark, source, params)
    order_filter = params.order_filter(fold=True)
    product_filter = params.product_filter(fold=True)
    normalized_id = normalize_code("product_id")

    in_lists = is_in_codes("price_list_id", params.list_ids, fold=True)
    list_items = book[PRICE_LISTS].where(in_lists).withColumn("folded", normalized_id)
    in_scope_products = book[PRODUCTS].where(params.product_type_filter(fold=True))
    price_ranges = aggregate_price_ranges(list_items, ["folded"]).join(
        in_scope_products.select(normalized_id.alias("folded")), "folded", "left_semi"
    )
    lines = (
        book[LINES]
        .where(order_filter & product_filter & is_pending())
        .withColumn("folded", normalized_id)
    )
    recent_lines = join_orders(
        lines,
        book[HEADERS].where(order_filter & params.date_filter()),
        book,
        "left_semi",
    )
    lines_with_ranges = salted_lookup(
        recent_lines, price_ranges, ["folded"], origin=lines, distinct_by=LINE_KEY
    )
    targets = lines_with_ranges.where(has_price_drift()).drop(*price_ranges.columns)

    exact_ranges = aggregate_price_ranges(list_rows(book, params)).join(
        get_products_in_scope(book, params), "product_id"
    )
    is_exact_match = holds(params.order_filter() & has_price_drift()).alias(
        "found_exactly"
    )
    return join_products(targets, exact_ranges, book, "left").select(
        *LINE_KEY, "product_id", is_exact_match
    )


def affected_orders(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Return the orders a run would update, with their target and total line counts."""
    book = open_book(spark, source).where(params.order_filter())
    union_inputs = [
        find_mispriced_lines(book, params).select(
            *ORDER_KEY, F.lit(True).alias("is_target")
        ),
        book[LINES].select(*ORDER_KEY, F.lit(True).alias("is_line")),
        book[HEADERS]
        .where(params.date_filter())
        .select(*ORDER_KEY, "issue_date", "total_excl_tax"),
    ]
    orders = (
        union_all(union_inputs)
        .groupBy(ORDER_KEY)
        .agg(
            F.max("issue_date").alias("issue_date"),
            F.max("total_excl_tax").alias("total_excl_tax"),
            F.count("is_target").alias("targets"),
            F.count("is_line").alias("line_count"),
        )
    )
    return orders.where("targets > 0")


def price_pick(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Return each target line's selected price and price list, with the number of candidate rows."""
    book = _open_book_for_full_comparison(spark, source, params).where(
        params.order_filter()
    )
    return with_candidate_counts(
        find_targets(book, params), list_rows(book, params), book
    ).select(
        *LINE_KEY,
        "product_id",
        F.col(PRICE).alias("old_price"),
        "new_price",
        "price_list_id",
        "candidates",
    )


def risky_targets(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Return target lines that need review before the run, with a flag for each reason.

    A line is flagged if its new price is null or non-positive, its unit tax would be stale because
    the order has no tax rows, it has multiple candidate prices, or its discounts exceed 100%.
    """
    book = _open_book_for_full_comparison(spark, source, params).where(
        params.order_filter()
    )
    targets = with_candidate_counts(
        find_targets(book, params), list_rows(book, params), book
    )
    flags = {
        "no_price": ~holds(F.col("new_price") > 0),
        "stale_tax": F.col("tax_rate").isNull(),
        "ambiguous": holds(F.col("candidate_prices") > 1),
        "over_discounted": holds(F.col("line_discount_pct") > 100),
    }
    flagged = with_discount_pct(with_tax_rate(targets, book), book).withColumns(flags)
    return flagged.where(F.greatest(*flags)).select(
        *LINE_KEY, "product_id", F.col(PRICE).alias("old_price"), "new_price", *flags
    )


def invoiced_quantity_exposure(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Compute, per order, the amount a run would restate on quantities already invoiced.

    A run reprices the full ordered quantity of a partially invoiced line. ``open_amount`` applies the
    same price difference to the uninvoiced quantity. Discounts and taxes are excluded.
    """
    invoiced_qty = F.col("qty_invoiced")
    remaining_qty = (F.col("qty_ordered") - invoiced_qty).cast(MEASURE)
    price_delta = zero_if_null("new_price") - zero_if_null(PRICE)
    book = open_book(spark, source).where(params.order_filter())
    targets = find_targets(book, params).where(invoiced_qty > 0)
    return targets.groupBy(ORDER_KEY).agg(
        F.count("*").alias("line_count"),
        total(extended_price(price_delta, invoiced_qty)).alias("restated_amount"),
        total(extended_price(price_delta, remaining_qty)).alias("open_amount"),
    )


def target_funnel(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Count all lines by division and outcome: the first exclusion reason, or 'target' if none applies."""
    book = _open_book_for_full_comparison(spark, source, params)
    in_scope = holds(params.order_filter() & params.product_filter())
    is_open = in_scope & holds(is_pending())

    # Only open lines need the product join, and headers are joined after aggregating lines per order.
    open_lines = join_products(
        book[LINES].where(is_open), _get_product_coverage(book, params), book, "left"
    )
    product_outcome = first_matching_label(
        {**_product_exclusion_conditions(), "price_current": ~has_price_drift()},
        "target",
    )
    line_exclusion = first_matching_label({"other_scope": ~in_scope}, "not_pending")
    lines = union_all(
        df.select(*ORDER_KEY, NET, outcome.alias("line_outcome"))
        for df, outcome in (
            (open_lines, product_outcome),
            (book[LINES].where(~is_open), line_exclusion),
        )
    )
    line_totals = lines.groupBy(*ORDER_KEY, "line_outcome").agg(
        F.count("*").alias("lines"), F.sum(NET).alias("net")
    )

    order_exclusions = {
        "other_scope": F.col("line_outcome") == "other_scope",
        "no_header": F.col("has_header").isNull(),
        "too_early": ~holds(params.date_filter()),
    }
    outcome = F.coalesce(first_matching_label(order_exclusions), "line_outcome").alias(
        "outcome"
    )
    orders = (
        line_totals.join(_get_header_dates(book, params), ORDER_KEY, "left")
        .groupBy(*ORDER_KEY, outcome)
        .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    )
    return orders.groupBy("division_id", "outcome").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("order_count"),
        total("net").alias("net_sum"),
    )


def unrepriceable_lines(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Return open lines a run silently skips due to a missing header, date, product or price list row."""
    book = _open_book_for_full_comparison(spark, source, params)
    lines = book[LINES].where(
        params.order_filter() & params.product_filter() & is_pending()
    )
    is_undated = F.col("issue_date").isNull()
    lines_with_dates = join_orders(lines, _get_header_dates(book, params), book, "left")
    candidate_lines = lines_with_dates.where(is_undated | params.date_filter())
    skip_reasons = {
        "no_header": F.col("has_header").isNull(),
        "no_issue_date": is_undated,
        "no_product": F.col("product_id").isNull(),
        **_product_exclusion_conditions(),
    }
    return (
        join_products(
            candidate_lines, _get_product_coverage(book, params), book, "left"
        )
        .select(
            *LINE_KEY,
            "product_id",
            first_matching_label(skip_reasons).alias("reason"),
            NET,
        )
        .where(F.col("reason") != "other_scope")
    )


def reprice_until_stable(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Return the number of runs until each target line's price repeats, and whether it converged.

    A line that has not converged by then is repriced on every run indefinitely. The runs are
    simulated as columns in a single pass, and nothing is published.
    """
    candidates = PriceCandidates.joined()
    lines = find_targets(
        _open_book_for_full_comparison(spark, source, params).where(
            params.order_filter()
        ),
        params,
    )
    price_history, cycle_checks = [F.col(PRICE)], []
    for run in range(1, _CYCLE_DETECTION_RUNS + 1):
        prev_price = price_history[-1]
        price = F.col(f"price_{run}")
        next_price = F.when(
            candidates.misprice(prev_price), candidates.new_price(prev_price)
        ).otherwise(prev_price)
        lines = lines.withColumn(f"price_{run}", next_price)
        for earlier_run, earlier_price in enumerate(price_history):
            cycle = F.struct(
                F.lit(run).alias("runs"),
                F.lit(run - earlier_run).alias("cycle_length"),
                price.alias("last_price"),
            )
            cycle_checks.append(F.when(price.eqNullSafe(earlier_price), cycle))
        price_history.append(price)
    has_converged = ~candidates.misprice(F.col("first.last_price"))
    lines = lines.withColumn("first", F.coalesce(*cycle_checks))
    return lines.select(*LINE_KEY, "first.*", has_converged.alias("settled"))


def review_sample(
    spark: SparkSession,
    source: Source,
    params: RepriceParams = STANDARD_RUN,
    per_stratum: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible sample of targets for manual review, stratified by division and product type.

    Lines are sampled by a seeded hash of their key, so row order and task retries do not affect the result.
    """
    book = open_book(spark, source).where(params.order_filter())
    targets = find_targets(book, params).select(
        *LINE_KEY,
        F.col(PRICE).alias("old_price"),
        "new_price",
        # A struct key makes the join null-safe when the product type is missing.
        F.struct("division_id", "product_type").alias("stratum"),
    )
    targets = materialize(targets, "targets")
    sample_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), *LINE_KEY), *LINE_KEY
    )
    # Spark also applies the row_number limit before the shuffle, so large strata do not cause skew.
    sampled = targets.withColumn("place", F.row_number().over(sample_window)).where(
        F.col("place") <= per_stratum
    )
    stratum_sizes = targets.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        *LINE_KEY, "stratum.product_type", "stratum_size", "old_price", "new_price"
    )


def _open_book_for_full_comparison(
    spark: SparkSession, source: Source, params: RepriceParams
) -> Book:
    """Open the book for a report that compares lines with every row of the selected price lists."""
    if params.rule is not PriceRule.ANY_DIFFERING:
        raise ValueError(
            f"this report does not apply to the price rule {params.rule.value}"
        )
    return open_book(spark, source).require(*TARGET_TABLES)


def _get_header_dates(book: Book, params: RepriceParams) -> DataFrame:
    headers = book[HEADERS].where(params.order_filter())
    return headers.select(*ORDER_KEY, "issue_date", F.lit(True).alias("has_header"))


def _get_product_coverage(book: Book, params: RepriceParams) -> DataFrame:
    """Return every product with its list price range and a flag for whether its type is in scope."""
    products = book[PRODUCTS].withColumn(
        "is_covered", holds(params.product_type_filter())
    )
    return products.join(
        aggregate_price_ranges(list_rows(book, params)), "product_id", "left"
    )


def _product_exclusion_conditions() -> dict[str, Column]:
    return {
        "unknown_product": F.col("is_covered").isNull(),
        "other_scope": ~F.col("is_covered"),
        "unlisted": F.col("low_price").isNull(),
    }
