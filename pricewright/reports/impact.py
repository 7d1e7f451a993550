"""Reports on a repricing run's projected impact on sales, taxes and discounts. Nothing is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.money import (
    extended_price,
    zero_if_null,
    percent_of,
    checked_cast,
    total,
)
from pricewright.functions.times import month_label
from pricewright.operators.amounts import NET, PRICE, preview_repriced_lines
from pricewright.operators.cascade import (
    net_change,
    update_order_taxes,
    repriced_orders,
)
from pricewright.operators.joins import salted_lookup, union_all, join_aggregates
from pricewright.operators.ordered import prepare_ordered_rows, running_sum
from pricewright.operators.targets import find_targets
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_KEY,
    LINES,
    ORDER_KEY,
    ORDER_TAXES,
    TOTAL,
)
from pricewright.sources.book import Source, open_book

SUBTOTAL_LABEL = "ALL"


def reprice_impact_rollup(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Roll up the net sales impact by division and issue month, with subtotals labelled 'ALL'."""
    orders = (
        preview_repriced_lines(open_book(spark, source), params, with_tax=False)
        .groupBy(*ORDER_KEY, month_label("issue_date").alias("issue_month"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(f"old_{NET}").alias("old"),
            F.sum(NET).alias("new"),
        )
    )
    # A rollup of empty input has no grand total, so add a placeholder row and drop the groups it creates.
    has_data_or_is_grand_total = (F.count("lines") > 0) | (
        F.grouping("division_id") == 1
    )
    return (
        union_all([orders, spark.range(1, numPartitions=1)])
        .rollup("division_id", "issue_month")
        .agg(
            zero_if_null(F.sum("lines")).alias("targets"),
            F.count("lines").alias("affected_orders"),
            total("old").alias("old_net"),
            total("new").alias("new_net"),
            (total("new") - total("old")).alias("net_change"),
            has_data_or_is_grand_total.alias("is_wanted"),
        )
        .where("is_wanted")
        .drop("is_wanted")
        .fillna(SUBTOTAL_LABEL)
    )


def top_repriced_orders(
    spark: SparkSession,
    source: Source,
    params: RepriceParams = STANDARD_RUN,
    top: int = 20,
) -> DataFrame:
    """Return the ``top`` orders in each division, ranked by absolute net change."""
    orders = (
        preview_repriced_lines(open_book(spark, source), params, with_tax=False)
        .groupBy(ORDER_KEY)
        .agg(F.count("*").alias("targets"), total(net_change()).alias("net_change"))
    )
    # Spark also applies the row_number limit before the shuffle, so large divisions do not cause skew.
    rank_window = Window.partitionBy("division_id").orderBy(
        F.abs("net_change").desc(), "order_number", "order_type"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return orders.select(*ORDER_KEY, rank, "targets", "net_change").where(
        F.col("place") <= top
    )


def product_impact_ranking(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Rank all repriced products by total absolute net change and compute the cumulative share."""
    abs_change = F.col("moved")
    products = (
        preview_repriced_lines(open_book(spark, source), params, with_tax=False)
        .groupBy("product_id")
        .agg(total(F.abs(net_change())).alias("moved"))
        .withColumn("largest_first", abs_change * -1)
    )
    ordered = prepare_ordered_rows(products, [], ["largest_first", "product_id"])
    grand_total = ordered.rows.agg(F.sum(abs_change).cast("double")).scalar()
    share = F.try_divide(F.col("so_far").cast("double"), grand_total).alias(
        "cumulative_share"
    )
    ranked = ordered.scan(place=running_sum(F.lit(1)), so_far=running_sum(abs_change))
    return ranked.rows.select("product_id", abs_change, "place", share)


def tax_impact_by_rate(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Sum the old and new order-level tax bases and amounts of affected orders by tax code and rate."""
    book = open_book(spark, source).where(params.order_filter())
    repriced = preview_repriced_lines(book, params, with_tax=False)
    old_amounts = {
        "old_taxable_amount": F.col("taxable_amount"),
        "old_tax_amount": F.col("tax_amount"),
    }
    orders = repriced_orders(book[LINES], repriced, sides=["excl_tax"])
    return (
        update_order_taxes(book[ORDER_TAXES].withColumns(old_amounts), orders)
        .groupBy("tax_code", "tax_rate")
        .agg(
            F.count("*").alias("row_count"),
            total("old_taxable_amount").alias("old_base"),
            total("taxable_amount").alias("new_base"),
            total("old_tax_amount").alias("old_tax"),
            total("tax_amount").alias("new_tax"),
        )
    )


def order_total_bridge(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Break down the change in each affected order's total into three components.

    A run also corrects stale amounts, so the new prices account for only the ``price_effect``.
    ``line_correction`` is the change from recalculating the target lines at their stored price, and
    ``header_correction`` is the sum of the stored lines minus the stored header total.
    """
    book = open_book(spark, source).where(params.order_filter())
    gross = checked_cast(
        extended_price(f"old_{PRICE}", "qty_ordered"), "gross_subtotal_excl_tax"
    )
    net_at_old_price = gross - percent_of(gross, "line_discount_pct")
    union_inputs = [
        preview_repriced_lines(book, params, with_tax=False).select(
            *ORDER_KEY,
            (F.col(NET) - net_at_old_price).alias("by_price"),
            net_change().alias("moved"),
        ),
        book[LINES].select(*ORDER_KEY, NET),
        book[HEADERS].where(params.date_filter()).select(*ORDER_KEY, "total_excl_tax"),
    ]
    orders = (
        union_all(union_inputs)
        .groupBy(ORDER_KEY)
        .agg(
            F.count("moved").alias("targets"),
            total("total_excl_tax").alias("old_total"),
            (total(NET) - total("total_excl_tax")).alias("header_correction"),
            (total("moved") - total("by_price")).alias("line_correction"),
            total("by_price").alias("price_effect"),
            (total(NET) + total("moved")).alias("new_total"),
        )
    )
    return orders.where("targets > 0")


def order_amounts_due(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Compute the amount due for each affected order, applying the header discount before tax.

    No stored column holds this amount: totals and tax bases exclude header discounts, and summing
    the discount rows counts the full discount once per row.
    """
    book = open_book(spark, source).where(params.order_filter())
    repriced = preview_repriced_lines(book, params, with_tax=False)
    orders = repriced_orders(
        book[LINES], repriced, book[HEADER_DISCOUNTS], sides=["excl_tax"]
    )
    net = F.col("order_excl_tax")
    discount = checked_cast(percent_of(net, "header_discount_pct"), "header_discount")
    tax = percent_of(net - discount, "tax_rate")
    return join_aggregates(
        orders, book[ORDER_TAXES], ORDER_KEY, F.sum("tax_rate").alias("tax_rate")
    ).select(
        *ORDER_KEY,
        net.alias("total_excl_tax"),
        discount.alias("header_discount"),
        tax.cast(TOTAL).alias("tax"),
        (net - discount + tax).cast(TOTAL).alias("amount_due"),
    )


def line_discount_shares(
    spark: SparkSession, source: Source, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Allocate each target line's new discount across its discount positions as additive shares.

    A run writes the full discount to every row. Here each share is the difference between consecutive
    rounded cumulative discounts, so a line's shares sum exactly to its discount.
    """
    book = open_book(spark, source).where(params.order_filter())
    discount_pct = F.col("discount_pct")
    cumulative_pct = F.col("so_far")
    gross = extended_price("new_price", "qty_ordered").alias("gross")
    targets = find_targets(book, params).select(*LINE_KEY, gross)
    discount_keys = book[LINE_DISCOUNTS].select(LINE_KEY)
    positions = (
        salted_lookup(book[LINE_DISCOUNTS], targets, LINE_KEY, origin=discount_keys)
        .groupBy(
            *LINE_KEY,
            "gross",
            "discount_seq",
            F.isnull("discount_seq").alias("unnumbered"),
        )
        .agg(zero_if_null(F.sum(discount_pct)).alias("discount_pct"))
    )
    ordered = prepare_ordered_rows(
        positions, LINE_KEY, ["unnumbered", "discount_seq"], discount_keys
    )
    share = percent_of("gross", cumulative_pct) - percent_of(
        "gross", cumulative_pct - discount_pct
    )
    return ordered.scan(so_far=running_sum(discount_pct)).rows.select(
        *LINE_KEY,
        "discount_seq",
        discount_pct,
        checked_cast(share, "share_excl_tax").alias("share_excl_tax"),
    )
