"""Export repriced orders as JSON documents for invoicing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricewright.functions.money import zero_if_null, checked_cast
from pricewright.operators.amounts import NET, PRICE, preview_repriced_lines
from pricewright.operators.joins import lookup
from pricewright.operators.lines import join_orders
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.reprice import read_recalculated_lines
from pricewright.schema import (
    DATE,
    FLAG,
    ID,
    LINE_KEY,
    LINES,
    MEASURE,
    MONEY,
    ORDER_FIELDS,
    ORDER_KEY,
    struct,
)
from pricewright.sources.book import Book
from pricewright.sources.files import replacing
from pricewright.sources.scratch import materialize
from pricewright.sources.store import open_store

DOCUMENT_SCHEMA = struct(
    **ORDER_FIELDS,
    issue_date=DATE,
    total_excl_tax=MONEY,
    line_items=ArrayType(
        struct(line_number=ID, unit_price=MEASURE, net=MONEY, repriced=FLAG)
    ),
)


def build_order_documents(book: Book, repriced_lines: DataFrame) -> DataFrame:
    """Build one document per order in ``repriced_lines``, with all its lines sorted by line number.

    Each document is a single row, so all lines of an order must be shuffled to one task. This
    happens only in the final aggregation, with each line projected down to four fields.
    """
    orders = repriced_lines.select(*ORDER_KEY, "issue_date").distinct()
    updates = repriced_lines.select(*LINE_KEY, F.struct(PRICE, NET).alias("new"))
    lines = lookup(join_orders(book[LINES], orders, book), updates, LINE_KEY, "left")
    current_values = F.coalesce("new", F.struct(PRICE, NET))
    line_item = F.struct(
        "line_number",
        current_values[PRICE].alias("unit_price"),
        current_values[NET].alias("net"),
        F.col("new").isNotNull().alias("repriced"),
    )
    return lines.groupBy(*ORDER_KEY, "issue_date").agg(
        checked_cast(F.sum(zero_if_null(current_values[NET])), "total_excl_tax").alias(
            "total_excl_tax"
        ),
        F.sort_array(F.collect_list(line_item)).alias("line_items"),
    )


def export_documents(documents: DataFrame, output: str) -> DataFrame:
    """Overwrite the export in ``output`` with ``documents`` and read them back.

    The output is JSON Lines, partitioned by division. Each document also stores its division as a
    string, so readers need not infer the type from a partition directory such as ``division=01``.
    """
    spark = documents.sparkSession
    with replacing(spark, output) as staging_dir:
        writer = documents.withColumn(
            "division", F.col("division_id")
        ).write.partitionBy("division")
        writer.json(staging_dir, ignoreNullFields=False)
    return spark.read.json(
        output, DOCUMENT_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )


def invoicing_export(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    version: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a run's repriced orders as one JSON document each, and read them back.

    If ``version`` is given, export the run that published it. Otherwise, preview a run with ``params``
    on the latest tables without publishing it. Each export fully replaces the ``output`` directory,
    which defaults to ``invoicing`` in the store.
    """
    store = open_store(spark, source, root)
    if version is None:
        book = store.book().where(params.order_filter())
        preview_df = preview_repriced_lines(book, params, with_tax=False).select(
            *LINE_KEY, "issue_date", PRICE, NET
        )
        repriced_lines = materialize(preview_df, "repriced-lines")
    else:
        commit = store.version(version)
        book = store.book(commit)
        repriced_lines = read_recalculated_lines(store, commit)
    return export_documents(
        build_order_documents(book, repriced_lines), output or store.path("invoicing")
    )
