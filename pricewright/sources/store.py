"""Atomic multi-table commits on plain files.

A run stages its output as a *draft* in a private directory. The draft becomes visible to readers
only on commit, and is deleted if the run fails.

Instead of rewriting a table, a run can add a *patch*: rows that replace all earlier rows with the
same key. Write volume therefore scales with the affected orders, not the size of the order book.
Published files and the input are never modified or deleted.

The input is the source of truth. When its owner replaces a table's files with a new extract, output
published on top of the old files is invalidated, and the next run starts from the new ones.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import AbstractContextManager
from copy import copy
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.joins import (
    Prefilter,
    replace_rows,
    salted_lookup,
    materialize_filtered,
    union_all,
)
from pricewright.operators.skew import is_broadcastable
from pricewright.schema import COUNT, INPUT_TABLES, Table
from pricewright.sources.book import Book, create_empty_df, read_table, table_path
from pricewright.sources.extract import SourceSnapshot
from pricewright.sources.files import Files, PrivateFolder
from pricewright.sources.scratch import new_scratch_path, temporary_scratch
from pricewright.sources.versions import (
    Commit,
    Location,
    Overtaken,
    Versions,
    file_name,
)

REVISION_COLUMN = "revision"
"""The column holding a patch's sequence number; the highest revision per key takes precedence."""

MAX_PATCHES = 24
"""Once a table has this many patches, the smaller half is compacted into one before another is added."""

_PARTITION_COLUMN = "part"


class Superseded(ValueError):
    """Raised when a version is no longer readable because its underlying input has been replaced."""


class TableStore(Versions):
    """A versioned table store under ``root``, whose initial version is the input in ``source``."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.source = str(source)
        super().__init__(spark, self.root)
        # Patches are only valid against the input they were derived from.
        self._source_note = f"{self.root}/source"
        self._source_name = Files(spark, self.source).qualified(self.source)
        if self.files.exists(self._source_note):
            if (
                recorded_source := self.files.read_text(self._source_note)
            ) != self._source_name:
                raise ValueError(
                    f"the store {self.root} belongs to the input {recorded_source}"
                )

    def branch(self, start: Commit, run_id: str) -> TableStore:
        """Create a private branch from ``start`` for the stages of one long run.

        Its tables become visible to readers only once they are passed to this store's ``commit``.
        """
        branch = copy(self)
        branch._folder, branch._start = (
            f"{self.root}/branches/{start.version}-{file_name(run_id)}",
            start,
        )
        return branch

    def resumable(self, job: str) -> AbstractContextManager[str]:
        """Scope a resumable job to the current input, so a new extract invalidates its unfinished runs."""
        return super().resumable(
            f"{job}/{SourceSnapshot(self.spark, self.source).fingerprint_of_all()}"
        )

    def book(
        self, commit: Commit | None = None, extract: SourceSnapshot | None = None
    ) -> Book:
        """Return a snapshot of the tables at ``commit`` (default: latest), isolated from later runs."""
        extract = extract or SourceSnapshot(self.spark, self.source)
        commit = commit or extract.taken_up(self.latest())
        base_tables = Book(
            self.spark, lambda table: self._open_base(table, commit, extract)
        )

        def open_table(table: Table) -> DataFrame:
            return self._apply_patches(
                table, base_tables[table], commit.location(table.name).patches
            )

        return (
            Book(self.spark, open_table, base_tables) if commit.tables else base_tables
        )

    def narrowed(self, commit: Commit, base_tables: Book, narrow: Prefilter) -> Book:
        """Return the tables at ``commit`` prefiltered by ``narrow``, given their unpatched ``base_tables``.

        A table and its patches are filtered before merging, so the table is scanned only once. Rows for
        keys outside the filter may be stale.
        """

        def open_table(table: Table) -> DataFrame:
            patches = commit.location(table.name).patches
            return self._apply_patches(
                table, narrow(base_tables[table]), patches, narrow=narrow
            )

        return Book(self.spark, open_table, base_tables)

    def parts(
        self, table: Table, location: Location, partition_ids: Iterable[int]
    ) -> DataFrame:
        """Read the given partitions of a table that exists only in the store. Spark prunes the rest."""
        partition_filter = F.col(_PARTITION_COLUMN).isin(list(partition_ids))
        base = self.scan(table, filter(None, [location.base]), partition_filter)
        return self._apply_patches(table, base, location.patches, partition_filter)

    def written(self, table: Table, *commits: Commit) -> DataFrame:
        """Return only the rows that the given commits wrote to ``table``."""
        folders = [
            commit.written[table.name]
            for commit in commits
            if table.name in commit.written
        ]
        return self.scan(table, folders)

    def patch_rows(
        self,
        table: Table,
        patches: Collection[str],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Return the rows of each key's latest revision in ``patches``, including the revision column."""
        rows = self.scan(with_revision(table), patches, partition_filter)
        if not table.key or len(patches) < 2:
            return rows
        latest_revisions = rows.groupBy(*table.key).agg(
            F.max(REVISION_COLUMN).alias(REVISION_COLUMN)
        )
        # Use an inner join, because Spark won't push a later ``prefilter`` below a semi join.
        return salted_lookup(rows, latest_revisions, [*table.key, REVISION_COLUMN])

    def publish(
        self,
        stage_fn: Callable[[Draft], Mapping[str, Any] | None],
        run_id: str | None = None,
    ) -> Commit:
        """Call ``stage_fn`` to write tables to a draft, then commit them atomically.

        The return value of ``stage_fn`` is stored as the commit's ``facts``. If it writes no rows, no
        version is created. If it raises, its files are deleted and the exception propagates unchanged.
        """
        run_id = run_id or uuid4().hex

        def try_publish(parent: Commit) -> Commit:
            with temporary_scratch(), Draft(self, parent) as draft:
                metadata = stage_fn(draft) or {}
                if draft.extract.has_changed():
                    raise Overtaken("the input was refreshed")
            pending_commit = Commit(
                parent.version, run_id, draft.tables, draft.written, metadata
            )
            if not draft.written:
                draft.discard()
                return pending_commit
            try:
                return self.commit(parent, pending_commit, draft.reads)
            except Overtaken:
                draft.discard()
                raise

        return self.once(try_publish, run_id)

    def commit(
        self, parent: Commit, pending_commit: Commit, reads: Iterable[str] = ()
    ) -> Commit:
        if not parent.version:
            self.files.create_once(self._source_note, self._source_name)
        return super().commit(parent, pending_commit, reads)

    def path(self, folder: str) -> str:
        """Return the full path of a directory referenced by a commit."""
        return f"{self.root}/{folder}"

    def write(self, table: Table, rows: DataFrame, folder: str) -> None:
        """Write rows as Parquet to a directory that must not exist yet."""
        partition_cols = [_PARTITION_COLUMN] if table.part else []
        rows.selectExpr(*table.columns, *partition_cols).write.partitionBy(
            partition_cols
        ).parquet(self.path(folder))

    def scan(
        self,
        table: Table,
        folders: Iterable[str],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Read directories created by ``write``. ``partition_filter`` applies only to partitioned tables."""
        if not (paths := [self.path(folder) for folder in folders]):
            return create_empty_df(self.spark, table.schema)
        if not table.part:
            return self.spark.read.schema(table.schema).parquet(*paths)
        # Spark's partition discovery handles one root path at a time.
        reader = self.spark.read.schema(
            table.extended(**{_PARTITION_COLUMN: COUNT}).schema
        )
        rows = union_all(reader.parquet(path) for path in paths)
        return (
            rows if partition_filter is None else rows.where(partition_filter)
        ).drop(_PARTITION_COLUMN)

    def _open_base(
        self, table: Table, commit: Commit, extract: SourceSnapshot
    ) -> DataFrame:
        location = commit.location(table.name)
        if not extract.underlies(table.name, location):
            raise Superseded(
                f"the input of {table.name} was refreshed after version {commit.version}"
            )
        if location.base:
            return self.scan(table, [location.base])
        if table.name in INPUT_TABLES:
            return read_table(self.spark, table_path(self.source, table), table)
        return create_empty_df(self.spark, table.schema)

    def _apply_patches(
        self,
        table: Table,
        base: DataFrame,
        patches: Mapping[str, int],
        partition_filter: Column | None = None,
        narrow: Prefilter | None = None,
    ) -> DataFrame:
        """Merge patches into ``base``, which is already filtered by ``partition_filter`` and ``narrow``."""
        if not patches:
            return base
        rows = self.patch_rows(table, patches, partition_filter).drop(REVISION_COLUMN)
        if not table.key:
            return base.unionByName(rows)
        keys = self.scan(table, patches, partition_filter).select(*table.key)
        if narrow:
            if not table.unique and not is_broadcastable(keys):
                # Materialize first, because a salted join scans its input more than once.
                base = materialize_filtered(base)
            rows, keys = narrow(rows), narrow(keys)
        keys = keys if table.unique else keys.distinct()
        patch_row_count = sum(patches.values())
        return replace_rows(
            base, keys, rows, table.unique, patch_row_count, narrowed=narrow is not None
        )


@dataclass(frozen=True)
class StagedOutput:
    """Rows written by a draft, read back from storage, with metrics collected during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, int]


class Draft:
    """The uncommitted output of one run attempt. As a context manager, it is discarded on error.

    ``book`` is the snapshot the attempt started from; ``tables`` holds the current table locations.
    """

    def __init__(self, store: TableStore, parent: Commit):
        self.store = store
        self.extract = SourceSnapshot(store.spark, store.source)
        start = self.extract.taken_up(parent)
        self.book = store.book(start, self.extract)
        self.tables = dict(start.tables)
        self.written: dict[str, str] = {}
        self._parent = parent
        self._dependencies: set[str] = set()
        self._folder = PrivateFolder(store.spark, f"{store.root}/data")

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if isinstance(error, Exception):
            self.discard()

    def location(self, table: Table) -> Location:
        return self.tables.get(table.name, Location())

    def narrowed(self, base_tables: Book, narrow: Prefilter) -> Book:
        """Return ``book`` prefiltered by ``narrow``. Call ``depend_on`` for its unpatched ``base_tables``."""
        return self.store.narrowed(
            self.extract.taken_up(self._parent), base_tables, narrow
        )

    def parts(self, table: Table, partition_ids_df: DataFrame) -> DataFrame:
        """Read the partitions listed in a single-column DataFrame, including this draft's writes."""
        location = self.location(table)
        is_empty = not location.base and not location.patches
        partition_ids = (
            []
            if is_empty
            else [value for (value,) in partition_ids_df.distinct().collect()]
        )
        self.depend_on(table)
        return self.store.parts(table, location, partition_ids)

    def near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the partitions of ``table`` that ``rows`` map to."""
        return self.parts(table, rows.selectExpr(table.part))

    def depend_on(self, *tables: Table) -> None:
        """Register ``tables`` as read dependencies, even though they are not read through ``book``."""
        self._dependencies.update([table.name for table in tables])

    @property
    def reads(self) -> list[str]:
        """The names of the tables read so far, including registered dependencies."""
        return [*self.book.opened, *self._dependencies]

    def replace(self, table: Table, rows: DataFrame, **metrics: Column) -> StagedOutput:
        """Stage a full overwrite of a table. ``metrics`` are aggregates observed during the write."""
        folder, staged = self._write(table, rows, metrics)
        self._record(
            table, Location(folder, revision=self.location(table).revision), folder
        )
        return staged

    def patch(self, table: Table, rows: DataFrame, **metrics: Column) -> StagedOutput:
        """Upsert ``rows``, replacing all rows with the same key; append if the table has no key.

        ``table`` may be an extended definition with extra audit columns. These are stored in
        the patch but are not visible to readers using the original definition.
        """
        location = self.location(table)
        revision = F.lit(location.revision + 1).cast(COUNT)
        folder, staged = self._write(
            with_revision(table), rows.withColumn(REVISION_COLUMN, revision), metrics
        )
        if staged.count:
            if len(location.patches) >= MAX_PATCHES:
                location = self._merge_small_patches(table, location)
            self._record(table, location.patched(folder, staged.count), folder)
        return replace(staged, rows=staged.rows.drop(REVISION_COLUMN))

    def rehearsal(self) -> Draft:
        """Create a separate draft from the same parent for a dry run; ``discard`` it afterwards."""
        return Draft(self.store, self._parent)

    def discard(self) -> None:
        """Delete the files staged by this draft."""
        self._folder.remove()

    def _record(self, table: Table, location: Location, folder: str) -> None:
        self.tables[table.name] = replace(
            location, extract=self.extract.fingerprint(table.name)
        )
        self.written[table.name] = folder

    def _merge_small_patches(self, table: Table, location: Location) -> Location:
        row_counts = location.patches
        small_patches = sorted(row_counts, key=row_counts.get)[
            : len(row_counts) // 2 + 1
        ]
        folder, compacted = self._write(
            with_revision(table), self.store.patch_rows(table, small_patches), {}
        )
        large_patches = {
            patch: count
            for patch, count in row_counts.items()
            if patch not in small_patches
        }
        return replace(location, patches={**large_patches, folder: compacted.count})

    def _write(
        self, table: Table, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> tuple[str, StagedOutput]:
        self.store.unchanged_since(self._parent, [table.name, *self.reads])
        folder = f"data/{self._folder.name}/{table.name}-{uuid4().hex[:8]}"
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        rows = _repartition_for_write(table, rows).observe(
            observation, F.count("*").alias("count"), *metric_cols
        )
        self.store.write(table, rows, folder)
        counts = {name: int(value or 0) for name, value in observation.get.items()}
        return folder, StagedOutput(
            self.store.scan(table, [folder]), counts.pop("count"), counts
        )


def open_store(spark: SparkSession, source: str, root: str | None = None) -> TableStore:
    """Open the store at ``root`` or, by default, a new scratch store in the session's shared directory."""
    return TableStore(spark, root or new_scratch_path(spark, "store"), source)


def with_revision(table: Table) -> Table:
    """Return the table definition used for patches, which adds the revision column."""
    return table.extended(**{REVISION_COLUMN: COUNT})


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column to avoid small files; oversized partitions are split."""
    return (
        rows.withColumn(_PARTITION_COLUMN, F.expr(table.part)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if table.part
        else rows
    )
