"""Store maintenance: version history, patch compaction and restoring earlier versions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricewright.schema import COUNT, ORDER_TABLES, TEXT, Table, struct
from pricewright.session import run_concurrently
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit

_VERSION_HISTORY_SCHEMA = struct(version=COUNT, run_id=TEXT, tables=TEXT, facts=TEXT)


def compact(store: TableStore, tables: Sequence[Table] = ORDER_TABLES) -> Commit:
    """Rewrite each patched table as a single folder without patches, leaving its data unchanged.

    Reading a patched table requires a join, which stops being a cheap broadcast once the patches are
    large, so compact after large runs. Each file is sorted by key, which lets later runs skip the
    row groups of other divisions, order types and orders.
    """

    def rewrite_table(draft: Draft, table: Table) -> tuple[str, int]:
        df = draft.book[table]
        df = df.sortWithinPartitions(*table.key) if table.key else df
        return table.name, draft.replace(table, df).count

    def stage_compaction(draft: Draft) -> dict:
        patched_tables = [table for table in tables if draft.location(table).patches]
        jobs = [partial(rewrite_table, draft, table) for table in patched_tables]
        return {"compacted_rows": dict(run_concurrently(store.spark, *jobs))}

    return store.publish(stage_compaction)


def restore(store: TableStore, version: int) -> Commit:
    """Publish all tables as of ``version``, rolling back every later run. No data is copied.

    The records of applied postings, changes and requests are also rolled back, so the batch jobs will
    reapply them. Run ids remain used, and stream offsets are not reset.
    """
    commit = Commit(
        run_id=uuid4().hex,
        tables=store.version(version).tables,
        facts={"restored": version},
    )
    return store.once(lambda parent: store.commit(parent, commit), commit.run_id)


def store_history(spark: SparkSession, source: str, root: str) -> DataFrame:
    """List every published version with its run id, written tables and recorded counts."""
    return _commits_to_df(spark, open_store(spark, source, root).history())


def compact_order_tables(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Rewrite the six order tables without patches, which makes them cheaper to read."""
    return _commits_to_df(spark, [compact(open_store(spark, source, root))])


def restore_version(
    spark: SparkSession, source: str, root: str, version: int
) -> DataFrame:
    """Publish all tables as they were at an earlier version; version 0 is the input."""
    return _commits_to_df(spark, [restore(open_store(spark, source, root), version)])


def _commits_to_df(spark: SparkSession, commits: Iterable[Commit]) -> DataFrame:
    rows = [
        (
            commit.version,
            commit.run_id,
            ", ".join(sorted(commit.written)),
            json.dumps(commit.facts),
        )
        for commit in commits
    ]
    return spark.createDataFrame(rows, _VERSION_HISTORY_SCHEMA)
