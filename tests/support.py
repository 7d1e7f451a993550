"""Helpers for writing small test tables and comparing results as multisets of rows."""

import json
import re
from collections import ChainMap, Counter
from contextlib import contextmanager
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from pricewright.plans.audit_trail import compare_versions
from pricewright.plans.feeds_sql import CHANGE_STATUSES
from pricewright.plans.price_feed import QUARANTINED_CHANGES
from pricewright.plans.runs_sql import TABLES_AFTER
from pricewright.schema import INPUT_TABLES, LINES, ORDER_TABLES
from pricewright.session import run_concurrently
from tests.result_types import RESULT_TYPES


def write_rows(folder, table, rows, part="part-0"):
    """Write dict rows as one Parquet file in the table's folder. Omitted columns are null."""
    path = Path(folder) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / f".{part}")
    (path / f".{part}").rename(path / f"{part}.parquet")


def write_tables(folder, rows_by_table):
    """Write every input table and return the folder path. Unspecified tables are empty."""
    for table in INPUT_TABLES.values():
        write_rows(folder, table, rows_by_table.get(table, []))
    return str(folder)


def run_sql(sql, folder):
    """Run ``sql`` in DuckDB against the input tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(folder) / f"{name}.parquet"
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_row_multiset(data):
    """Count the occurrences of each row in a DataFrame or Arrow table."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(_normalize_value(row) for row in table.to_pylist())


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if hasattr(value, "timestamp"):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
        f"{missing.total()} of {expected.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result_df, sql, folder, not_empty=False):
    expected = run_sql(sql, folder)
    assert result_df.columns == expected.column_names
    assert expected.num_rows or not not_empty
    assert_same_rows(result_df, expected)


def assert_declared_types(result_df, job_name):
    assert (
        result_df.schema.simpleString()
        == DataType.fromDDL(RESULT_TYPES[job_name]).simpleString()
    )


def assert_after_one_standard_run(store):
    book, folder = store.book(), store.source
    _for_each_table(
        book,
        lambda table: assert_matches_sql(book[table], TABLES_AFTER[table.name], folder),
    )


def assert_invalid_changes_quarantined_once(store):
    invalid_sql = (
        f"SELECT change_id, status FROM ({CHANGE_STATUSES}) WHERE status <> 'valid'"
    )
    assert_matches_sql(
        store.book()[QUARANTINED_CHANGES].select("change_id", "status"),
        invalid_sql,
        store.source,
    )


def assert_same_tables(actual_book, expected_book):
    _for_each_table(
        actual_book,
        lambda table: assert_same_rows(actual_book[table], expected_book[table]),
    )


def assert_diff_is_exact(store, old_commit, new_commit):
    """Assert that ``compare_versions`` returns exactly the rows that differ between two full snapshots."""
    actual_diff = Counter()
    diff_df = compare_versions(
        store.spark, store.source, store.root, old_commit.version, new_commit.version
    )
    for row in diff_df.collect():
        values = json.loads(row.row_values, parse_float=Decimal).values()
        key = [row[column] for column in INPUT_TABLES[row.table_name].key]
        actual_diff[
            (row.table_name, row.side, *map(str, [*key, *values]))
        ] += row.copies

    def diff_table(table):
        before, after = (
            to_row_multiset(store.book(commit)[table])
            for commit in (old_commit, new_commit)
        )
        return {
            (table.name, side, *map(str, row)): count
            for side, row_counts in (
                ("before", before - after),
                ("after", after - before),
            )
            for row, count in row_counts.items()
        }

    assert actual_diff and actual_diff == dict(
        ChainMap(*_for_each_table(store, diff_table))
    )


def _for_each_table(book_or_store, func):
    return run_concurrently(
        book_or_store.spark, *(partial(func, table) for table in ORDER_TABLES)
    )


def prices_by_order(store):
    """Map each order number to its published unit price. Assumes one line per order."""
    return dict(
        store.book()[LINES].select("order_number", "unit_price_excl_tax").collect()
    )


def create_session(spark, settings):
    """Create a separate session with the given settings on the same SparkContext."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_records_written(node):
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_plans():
    """Capture the physical plan of every ``collect`` call and Parquet write within the block."""
    plans = []

    def patch_action(target_class, method_name, get_df):
        action = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            df = get_df(self)
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return action(self, *args, **kwargs)

        return patch.object(target_class, method_name, wrapper)

    with (
        patch_action(DataFrame, "collect", lambda df: df),
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
    ):
        yield plans


def count_scans(folder, plans):
    """Count the scans in ``plans`` that read the named folder or one of its subfolders."""
    return len(re.findall(rf"Location: .*/{re.escape(folder)}\b", "".join(plans)))
