"""Entry points for common repricing runs, each returning a report of what it published.

Every function reads the input tables from the folder ``source`` and publishes to the store at
``root``. If ``root`` is omitted, it performs a trial run in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.amounts import NET, PRICE, old_and_new_price
from pricewright.operators.joins import lookup
from pricewright.params import (
    STANDARD_RUN,
    FULL_REPRICE_PARAMS,
    PriceRule,
    RepriceParams,
)
from pricewright.plans.reprice import (
    REPRICED_HEADERS,
    REPRICED_LINES,
    reprice,
    summary_of,
)
from pricewright.schema import DATE, HEADERS, LINE_KEY, ORDER_KEY, Table
from pricewright.sources.store import open_store


def reprice_pending_orders(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    run_id: str | None = None,
) -> DataFrame:
    """Reprice the open lines, publish the six order tables atomically, and report row counts per step."""
    return summary_of(
        reprice(open_store(spark, source, root), params, run_id)
    ).to_frame(spark)


def reprice_nothing_pending(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Run a no-op smoke test that starts from the latest issue date, so no orders match."""
    store = open_store(spark, source, root)
    (latest_issue_date,) = store.book()[HEADERS].agg(F.max("issue_date")).first()
    report = summary_of(
        reprice(store, replace(params, start_date=latest_issue_date))
    ).to_frame(spark)
    return report.select(
        F.lit(latest_issue_date).cast(DATE).alias("start_date"), "message"
    )


def reprice_whole_book(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = FULL_REPRICE_PARAMS,
) -> DataFrame:
    """Reprice every dated order from one list after a general price revision; report totals per order."""
    headers = _run_and_read_output(spark, source, root, params, REPRICED_HEADERS)
    return headers.select(*ORDER_KEY, "targets", "total_excl_tax", "total_incl_tax")


def reprice_single_order(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = replace(STANDARD_RUN, order_number="25-00000007"),
) -> DataFrame:
    """Reprice one order number on demand and report its repriced lines."""
    lines = _run_and_read_output(spark, source, root, params, REPRICED_LINES)
    return lines.select(
        *LINE_KEY, "product_id", *old_and_new_price(), NET, "net_subtotal_incl_tax"
    )


def reprice_single_product(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = replace(STANDARD_RUN, product_code="PK-PALLET"),
) -> DataFrame:
    """Reprice one product across the open orders and report their old and new totals."""
    headers = _run_and_read_output(spark, source, root, params, REPRICED_HEADERS)
    new_total = F.col("total_excl_tax").alias("new_total")
    return headers.select(*ORDER_KEY, "targets", "old_total", new_total)


def reprice_product_type(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = replace(STANDARD_RUN, product_type="SPARE"),
) -> DataFrame:
    """Reprice one product type across the open orders and report the repriced lines."""
    lines = _run_and_read_output(spark, source, root, params, REPRICED_LINES)
    return lines.select(
        *LINE_KEY, "product_id", *old_and_new_price(), NET, "net_unit_price_excl_tax"
    )


def reprice_list_precedence(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Reprice from the first price list that contains each product, so reruns are idempotent."""
    lines = _run_and_read_output(
        spark, source, root, replace(params, rule=PriceRule.FIRST_LIST), REPRICED_LINES
    )
    return lines.select(
        *LINE_KEY, "product_id", *old_and_new_price(), "price_list_id", NET
    )


def reprice_assigned_list(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Reprice each order from the price list assigned in its header."""
    params = replace(params, rule=PriceRule.ASSIGNED_LIST)
    lines = _run_and_read_output(spark, source, root, params, REPRICED_LINES)
    return lines.select(
        *LINE_KEY, "product_id", *old_and_new_price(), "price_list_id", NET
    )


def reprice_second_run(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Run twice, as a scheduler would, and report the lines that the second run repriced again."""
    store = open_store(spark, source, root)
    first_run_lines = store.written(REPRICED_LINES, reprice(store, params))
    second_run_lines = store.written(REPRICED_LINES, reprice(store, params))
    original_prices = first_run_lines.select(
        *LINE_KEY, F.col(f"old_{PRICE}").alias("old_price")
    )
    return lookup(second_run_lines, original_prices, LINE_KEY).select(
        *LINE_KEY,
        "old_price",
        F.col(f"old_{PRICE}").alias("first_price"),
        F.col(PRICE).alias("second_price"),
        NET,
    )


def _run_and_read_output(
    spark: SparkSession,
    source: str,
    root: str | None,
    params: RepriceParams,
    table: Table,
) -> DataFrame:
    """Run the job and read back the rows that it published for ``table``."""
    store = open_store(spark, source, root)
    return store.written(table, reprice(store, params))
