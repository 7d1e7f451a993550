"""Load a text extract of the order book into the Parquet folder used as run input."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from pricewright.functions.money import zero_if_null
from pricewright.operators.joins import salted_lookup, union_all
from pricewright.schema import BOOK_TABLES, FLAG, ORDER_KEY, ORDER_TABLES, TEXT, Table
from pricewright.session import run_concurrently
from pricewright.sources.book import create_empty_df, table_path
from pricewright.sources.delimited import read_delimited
from pricewright.sources.files import PrivateFolder, replacing
from pricewright.sources.scratch import materialize, new_scratch_path, temporary_scratch

UNREADABLE_ORDER_REASON = "another record of the order is unreadable"

_CONTROL_SUM_TYPE = DecimalType(38, 4)


def held_rows(table: Table) -> Table:
    """Return the quarantine table for ``table``. Rows flagged ``is_unreadable`` keep their raw ``record``."""
    return table.extended(
        f"held_{table.name}", reason=TEXT, is_unreadable=FLAG, record=TEXT
    )


def load_text_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the eight tables from delimited text and report control totals for each.

    If any record is unreadable, its entire order is quarantined, since the order totals would be wrong.
    Quarantined rows go to tables named ``held_<table>``. All tables are published to ``output`` together,
    replacing any previous load, so a store on that folder treats them as a new extract.
    """
    output = output or new_scratch_path(spark, "extract") + "/tables"
    session = _with_concurrent_writers(spark)
    raw_dfs = [read_delimited(session, source, table) for table in BOOK_TABLES]
    with replacing(spark, output) as folder, temporary_scratch():
        parsed_dfs = dict(
            zip(
                BOOK_TABLES,
                run_concurrently(
                    spark, *(partial(_materialize_parsed_rows, df) for df in raw_dfs)
                ),
            )
        )
        unreadable_keys = union_all(
            parsed_dfs[table].where("is_unreadable").select(ORDER_KEY)
            for table in ORDER_TABLES
        )
        held_orders = materialize(
            unreadable_keys.distinct().withColumn(
                "order_problem", F.lit(UNREADABLE_ORDER_REASON)
            ),
            "held",
        )
        run_concurrently(
            spark,
            *(
                partial(_write, folder, table, df, held_orders)
                for table, df in parsed_dfs.items()
            ),
        )
    return _compute_control_totals(spark, output)


def _with_concurrent_writers(spark: SparkSession) -> SparkSession:
    """Return a session configured like ``spark`` whose tasks write two partitions concurrently without sorting."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    # Spark falls back to sorting as soon as this many files are open.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 3)
    return session


def _write_partitioned_by_flag(rows: DataFrame, flag: str, folder: str) -> DataFrame:
    """Write ``rows`` partitioned by ``flag`` and read them back, so filters on it prune partitions."""
    rows.write.partitionBy(flag).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _materialize_parsed_rows(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("is_unreadable", F.isnotnull("problem"))
    rows = rows.withColumn("record", F.when(F.col("is_unreadable"), F.col("record")))
    return _write_partitioned_by_flag(
        rows, "is_unreadable", new_scratch_path(rows.sparkSession, "parsed")
    )


def _write(folder: str, table: Table, rows: DataFrame, held_orders: DataFrame) -> None:
    """Write a table and its quarantine table in a single pass. Only quarantined rows are read again."""
    readable_rows = rows.where("NOT is_unreadable").select(table.columns)
    is_held = F.lit(False)
    if table in ORDER_TABLES:
        readable_rows = salted_lookup(readable_rows, held_orders, ORDER_KEY, "left")
        is_held = F.isnotnull("order_problem")
    staging_dir = PrivateFolder(rows.sparkSession, folder)
    readable_rows = _write_partitioned_by_flag(
        readable_rows.select(*table.columns, is_held.alias("is_held")),
        "is_held",
        staging_dir.path,
    )

    held_order_columns = {
        "reason": F.lit(UNREADABLE_ORDER_REASON),
        "is_unreadable": F.lit(False),
    }
    quarantined_dfs = [
        rows.where("is_unreadable").withColumnRenamed("problem", "reason"),
        readable_rows.where("is_held").withColumns(held_order_columns),
    ]
    quarantine_table = held_rows(table)
    union_all(quarantined_dfs).select(quarantine_table.columns).write.parquet(
        table_path(folder, quarantine_table)
    )

    if staging_dir.exists(loaded_path := f"{staging_dir.path}/is_held=false"):
        if staging_dir.exists(success_marker := f"{staging_dir.path}/_SUCCESS"):
            staging_dir.move(success_marker, f"{loaded_path}/_SUCCESS")
        staging_dir.move(loaded_path, table_path(folder, table))
    else:
        # An empty table still needs a file to store its schema.
        create_empty_df(rows.sparkSession, table.schema).write.parquet(
            table_path(folder, table)
        )
    staging_dir.remove()


def _compute_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    def read_table(table: Table) -> DataFrame:
        return spark.read.schema(table.schema).parquet(table_path(folder, table))

    def compute_table_totals(table: Table) -> DataFrame:
        def sum_across_columns(data_type: type, metric_fn) -> Column:
            terms = [
                zero_if_null(metric_fn(F.col(field.name)))
                for field in table.schema
                if isinstance(field.dataType, data_type)
            ]
            return reduce(operator.add, terms, F.lit(0))

        row_metrics = read_table(table).select(
            sum_across_columns(
                object, lambda column: column.isNull().cast("int")
            ).alias("nulls"),
            sum_across_columns(StringType, F.octet_length).alias("bytes"),
            sum_across_columns(DecimalType, lambda column: column)
            .cast(_CONTROL_SUM_TYPE)
            .alias("decimals"),
        )
        return union_all(
            [row_metrics, read_table(held_rows(table)).select("is_unreadable")]
        ).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("rows_read"),
            F.count("nulls").alias("rows_loaded"),
            F.count("is_unreadable").alias("rows_held"),
            F.count_if("is_unreadable").alias("rows_unreadable"),
            zero_if_null(F.sum("nulls")).alias("null_values"),
            zero_if_null(F.sum("bytes")).alias("text_bytes"),
            zero_if_null(F.sum("decimals"))
            .cast(_CONTROL_SUM_TYPE)
            .alias("decimal_sum"),
        )

    return union_all(map(compute_table_totals, BOOK_TABLES))
