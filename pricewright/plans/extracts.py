"""Write a full snapshot of one order table, with repricing applied, as a plain Parquet directory.

Intended for consumers that need a single table without a store. Only the tables it depends on are
read. ``output`` must not already exist, which prevents overwriting the input. It defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pricewright.functions.conditions import holds
from pricewright.operators import cascade
from pricewright.operators.amounts import (
    NET,
    preview_repriced_lines,
    recalculate_amounts,
)
from pricewright.operators.targets import flag_target_lines, is_candidate_line
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_KEY,
    LINE_TAXES,
    LINES,
    ORDER_KEY,
    ORDER_TAXES,
    Table,
)
from pricewright.sources.book import Source, open_book
from pricewright.sources.scratch import materialize, new_scratch_path


class _TableSplit:
    """A table split into the ``rows`` that a run may update and the out-of-scope rows.

    Out-of-scope rows pass straight from the scan to the output, bypassing all joins and shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        params: RepriceParams,
        table: Table,
        reach: Column | None = None,
    ):
        full_book = open_book(spark, source)
        order_filter = params.order_filter()
        reach = order_filter if reach is None else reach
        self.book = full_book.where(order_filter)
        self.rows = full_book[table].where(reach)
        self._rest = full_book[table].where(~holds(reach))
        self._table = table

    def write(self, updated_df: DataFrame, output: str | None) -> DataFrame:
        """Write the table with ``rows`` replaced by ``updated_df``, and read it back."""
        spark, table = self.book.spark, self._table
        output = output or new_scratch_path(spark, table.name)
        self._rest.union(updated_df.selectExpr(table.columns)).write.parquet(output)
        return spark.read.schema(table.schema).parquet(output)


def reprice_order_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Write all order lines, updating each target's price and recalculating its nine amounts."""
    split = _TableSplit(spark, source, params, LINES, reach=is_candidate_line(params))
    return split.write(
        recalculate_amounts(
            flag_target_lines(split.book, params), split.book, only="is_target"
        ),
        output,
    )


def reprice_order_headers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Write all headers, recalculating the totals of affected orders from all their lines."""
    split = _TableSplit(spark, source, params, HEADERS)
    repriced_lines = preview_repriced_lines(split.book, params)
    orders = cascade.repriced_orders(split.book[LINES], repriced_lines)
    return split.write(cascade.update_headers(split.rows, orders, whole=True), output)


def reprice_line_discounts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Write all line discount rows, setting each row of a target line to that line's full new discount."""
    split = _TableSplit(spark, source, params, LINE_DISCOUNTS)
    repriced_lines = preview_repriced_lines(split.book, params)
    return split.write(
        cascade.update_line_discounts(split.rows, repriced_lines, whole=True), output
    )


def reprice_header_discounts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Write all header discount rows, recalculating positive discounts on affected orders from the new totals."""
    split = _TableSplit(spark, source, params, HEADER_DISCOUNTS)
    repriced_lines = preview_repriced_lines(split.book, params)
    orders = cascade.repriced_orders(split.book[LINES], repriced_lines, split.rows)
    return split.write(
        cascade.update_header_discounts(split.rows, orders, whole=True), output
    )


def reprice_line_taxes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Write all line tax rows, updating the tax base of targets and recalculating tax across affected orders."""
    split = _TableSplit(spark, source, params, LINE_TAXES)
    preview_df = preview_repriced_lines(split.book, params, with_tax=False).select(
        *LINE_KEY, "issue_date", NET
    )
    repriced_lines = materialize(preview_df, "repriced-lines")
    orders = repriced_lines.select(*ORDER_KEY, "issue_date").distinct()
    return split.write(
        cascade.update_line_taxes(split.rows, repriced_lines, orders, whole=True),
        output,
    )


def reprice_order_taxes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Write all order tax rows, recalculating tax on affected orders from the new header total."""
    split = _TableSplit(spark, source, params, ORDER_TAXES)
    repriced_lines = preview_repriced_lines(split.book, params, with_tax=False)
    orders = cascade.repriced_orders(
        split.book[LINES], repriced_lines, sides=["excl_tax"]
    )
    return split.write(
        cascade.update_order_taxes(split.rows, orders, whole=True), output
    )
