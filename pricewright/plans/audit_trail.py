"""Audit trail for repricing runs: a column-level change log for lines, and diffs between versions."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricewright.operators.amounts import AMOUNTS, PRICE, preview_repriced_lines
from pricewright.operators.joins import lookup, semi_join, union_all
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.reprice import reprice
from pricewright.schema import (
    ID,
    LINE_FIELDS,
    LINE_KEY,
    LINES,
    ORDER_KEY,
    ORDER_TABLES,
    TEXT,
    Table,
    struct,
)
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit

_AUDITED_COLUMNS = [PRICE, *AMOUNTS]
_AUDIT_VALUE_TYPE = DecimalType(20, 4)

CHANGE_LOG = Table(
    "line_change_log",
    struct(
        run_id=TEXT,
        **LINE_FIELDS,
        column_name=TEXT,
        old_value=_AUDIT_VALUE_TYPE,
        new_value=_AUDIT_VALUE_TYPE,
    ),
)


def log_changes(store: TableStore, lines: DataFrame, run_id: str) -> Commit:
    """Append a log row for each audited value that differs from its ``old_`` column. Idempotent per run."""
    change_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"old_{column}").cast(_AUDIT_VALUE_TYPE).alias("old_value"),
            F.col(column).cast(_AUDIT_VALUE_TYPE).alias("new_value"),
        )
        for column in _AUDITED_COLUMNS
    ]
    entries = lines.select(
        F.lit(run_id).alias("run_id"), *LINE_KEY, F.inline(F.array(*change_structs))
    )
    changes = entries.where(~F.col("old_value").eqNullSafe(F.col("new_value")))

    def stage_change_log(draft: Draft) -> dict[str, int]:
        return {"logged_values": draft.patch(CHANGE_LOG, changes).count}

    return store.publish(stage_change_log, f"{run_id}/change-log")


def log_published_run(store: TableStore, commit: Commit) -> Commit:
    """Log the values that a published run changed relative to the previous version."""
    previous_lines = store.book(store.version(commit.version - 1))[LINES]
    old_values = previous_lines.select(
        *LINE_KEY,
        *(F.col(column).alias(f"old_{column}") for column in _AUDITED_COLUMNS),
    )
    return log_changes(
        store, lookup(store.written(LINES, commit), old_values, LINE_KEY), commit.run_id
    )


def reprice_change_log(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    run_id: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Log the old and new line values for every change in a run, and return the log entries.

    If ``version`` is given, log the run that published it. Otherwise, preview a run with ``params``
    on the latest tables, so the changes can be approved before they are applied.
    """
    store = open_store(spark, source, root)
    if version is None:
        commit = log_changes(
            store, preview_repriced_lines(store.book(), params), run_id or uuid4().hex
        )
    else:
        commit = log_published_run(store, store.version(version))
    return store.written(CHANGE_LOG, commit).drop("run_id")


def diff_versions(store: TableStore, earlier: Commit, later: Commit) -> DataFrame:
    """Return the row-level diff of the six order tables between two versions.

    Tax and discount rows have no primary key and may be duplicated, so tables are compared as
    multisets. An update appears as two rows, with ``side`` set to 'before' and 'after'. ``copies``
    is the number of identical rows added or removed, and ``row_values`` holds the remaining columns
    as JSON. Rows rewritten with unchanged values are omitted.
    """
    before = store.book(earlier).require(*ORDER_TABLES)
    after = store.book(later)
    diffs = []
    for table in ORDER_TABLES:
        old_location, new_location = earlier.location(table.name), later.location(
            table.name
        )
        if new_location.extends(old_location):
            # Only keys patched between the two versions can differ.
            patched_df = store.patch_rows(
                table,
                [
                    patch
                    for patch in new_location.patches
                    if patch not in old_location.patches
                ],
            )
            diffs.append(
                _diff_table(
                    table, semi_join(before[table], patched_df, table.key), patched_df
                )
            )
        else:
            diffs.append(_diff_table(table, before[table], after[table]))
    return union_all(diffs)


def reprice_version_diff(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Run the repricing job and return the rows whose values changed in the six order tables."""
    store = open_store(spark, source, root)
    commit = reprice(store, params)
    return diff_versions(
        store, store.version(commit.version - 1) if commit.written else commit, commit
    )


def compare_versions(
    spark: SparkSession, source: str, root: str, earlier: int, later: int
) -> DataFrame:
    """Return the rows of the six order tables that differ between two published versions."""
    store = open_store(spark, source, root)
    return diff_versions(store, store.version(earlier), store.version(later))


def _diff_table(table: Table, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    signed_dfs = [
        df.select(*table.columns, F.lit(sign).alias("sign"))
        for df, sign in ((before_df, -1), (after_df, 1))
    ]
    count_delta = F.col("balance")
    deltas_df = (
        union_all(signed_dfs).groupBy(table.columns).agg(F.sum("sign").alias("balance"))
    )
    row_values = F.struct(
        *(column for column in table.columns if column not in LINE_KEY)
    )
    line_number = (
        F.col("line_number") if "line_number" in table.columns else F.lit(None).cast(ID)
    )
    return deltas_df.where(count_delta != 0).select(
        F.lit(table.name).alias("table_name"),
        *ORDER_KEY,
        line_number.alias("line_number"),
        F.when(count_delta < 0, "before").otherwise("after").alias("side"),
        F.abs(count_delta).alias("copies"),
        F.to_json(row_values, {"ignoreNullFields": "false"}).alias("row_values"),
    )
