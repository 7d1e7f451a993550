"""A consistent snapshot of the order book, read with declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.schema import LINES, ORDER_TABLES, Table
from pricewright.session import run_concurrently

_HIGH_LINE_NUMBER = 10_000


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


class Book:
    """The tables of one snapshot. ``book[LINES]`` loads a table lazily and reuses the DataFrame.

    ``book.unpatched`` exposes the same tables without a store's patches applied. These are plain
    scans, which makes them a cheap way to estimate key distributions.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        unpatched: Book | None = None,
    ):
        self.spark = spark
        self.unpatched = unpatched or self
        self._open_table = open_table
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> Book:
        """Create a book from existing DataFrames, such as catalog tables, keyed by table name."""

        def open_table(table: Table) -> DataFrame:
            check_schema(table, dataframes[table.name].schema)
            return dataframes[table.name].select(table.columns)

        return cls(spark, open_table)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def opened(self) -> list[str]:
        """The names of the tables loaded so far."""
        return [table.name for table in self._opened.copy()]

    @cached_property
    def far_lines(self) -> DataFrame:
        """Unpatched order lines with a large absolute line number, used to detect hot order keys.

        Line numbers are unique within an order, so any very large order must contain such lines.
        Data without them is skipped using Parquet statistics, with no rows read.
        """
        return self.unpatched[LINES].where(
            ~F.col("line_number").between(-_HIGH_LINE_NUMBER, _HIGH_LINE_NUMBER)
        )

    def require(self, *tables: Table) -> Book:
        """Open ``tables`` eagerly and concurrently to fail fast on a missing or invalid table."""
        unopened_tables = [table for table in tables if table not in self._opened]
        run_concurrently(
            self.spark, *(partial(self.__getitem__, table) for table in unopened_tables)
        )
        return self

    def where(
        self, condition: Column, tables: Collection[Table] = ORDER_TABLES
    ) -> Book:
        """Return a book with ``tables`` (by default the six order tables) filtered by ``condition``."""
        return Book(
            self.spark,
            lambda table: (
                self[table].where(condition) if table in tables else self[table]
            ),
            None if self.unpatched is self else self.unpatched.where(condition, tables),
        )


Source = str | Book
"""A report's input: a directory containing one ``<table>.parquet`` per table, or a ``Book``."""


def open_book(spark: SparkSession, source: Source) -> Book:
    """Open the ``source`` directory as a ``Book``, or return ``source`` if it already is one."""
    if isinstance(source, Book):
        return source
    return Book(
        spark, lambda table: read_table(spark, table_path(source, table), table)
    )


def table_path(base_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet with the declared schema, failing on a missing column or a type mismatch.

    Supports Hive-style partitioning: partition columns use their declared types, so division
    '01' keeps its leading zero. Undeclared columns are pruned.
    """
    df = spark.read.parquet(path)
    if _find_schema_mismatches(table, df.schema):
        file_columns = (
            spark.read.option("recursiveFileLookup", True).parquet(path).columns
        )
        partition_fields = [
            field
            for field in table.schema
            if field.name in {*df.columns} - {*file_columns}
        ]
        check_schema(table, StructType([*df.schema, *partition_fields]))
        df = spark.read.schema(table.schema).parquet(path)
    return df.to(table.schema)


def check_schema(table: Table, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``actual_schema`` has every declared column with the expected type."""
    if mismatches := _find_schema_mismatches(table, actual_schema):
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are eliminated."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def _find_schema_mismatches(table: Table, actual_schema: StructType) -> list[str]:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    return [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
