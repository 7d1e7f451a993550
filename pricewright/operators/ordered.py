"""Skew-resistant window functions: running aggregates and previous or next non-null values.

A standard window processes all rows of a key in one task, and a global window does so for the whole
dataset. Standard windows are therefore used only for non-skewed keys. Hot-key rows are
range-partitioned by key and sort order into evenly sized *slices*. Windows run within each slice,
and the results are merged with the carry-over from preceding slices. Only keys that span a slice
boundary have a carry-over, so it takes a few rows per shuffle partition regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pricewright.functions.money import zero_if_null
from pricewright.operators.joins import union_all
from pricewright.operators.skew import key_hash_in, get_hot_key_hashes
from pricewright.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_GLOBAL_KEY_COLUMN = "_everything"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Scan:
    """A window calculation over the preceding rows, or the following rows if ``backwards``.

    ``total`` aggregates values through the current row, and ``merge`` combines two partial aggregates.
    Without them, the result is the nearest non-null value, excluding the current row.
    """

    value: Column
    backwards: bool = False
    total: Callable[[Column], Column] | None = None
    merge: Callable[[Column, Column], Column] = F.coalesce

    def over(
        self,
        value: Column,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        end: int,
    ) -> Column:
        """Aggregate ``value`` from the start of the window partition to ``end`` rows past the current row."""
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        aggregate = self.total(value) if self.total else F.last(value, ignorenulls=True)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, end))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression for the value a slice carries over to the next."""
        if self.total:
            return self.total(self.value)
        sort_key = F.when(self.value.isNotNull(), F.struct(*order_by))
        return (F.min_by if self.backwards else F.max_by)(self.value, sort_key)


def running_sum(value: Column, backwards: bool = False) -> Scan:
    """Define an inclusive running sum of a non-null ``value``, from the last row if ``backwards``."""
    return Scan(
        value,
        backwards,
        F.sum,
        lambda local_sum, carry: local_sum + zero_if_null(carry),
    )


def running_max(value: Column) -> Scan:
    """Define a running maximum of ``value`` from the first row through the current row."""
    return Scan(value, total=F.max, merge=F.greatest)


def previous_non_null(value: Column) -> Scan:
    """Define a scan for the nearest non-null ``value`` before the current row."""
    return Scan(value)


def next_non_null(value: Column) -> Scan:
    """Define a scan for the nearest non-null ``value`` after the current row."""
    return Scan(value, backwards=True)


@dataclass(frozen=True)
class OrderedRows:
    """Result of ``prepare_ordered_rows``: rows of non-skewed keys in ``whole``, the rest in ``sliced``."""

    key: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None
    border_keys: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        dfs = [df for df in (self.whole, self.sliced) if df is not None]
        return union_all(dfs).drop(_SLICE_COLUMN, _GLOBAL_KEY_COLUMN)

    def where(self, condition: Column) -> OrderedRows:
        return self._apply(
            lambda rows: rows.where(condition), lambda rows: rows.where(condition)
        )

    def scan(self, **scans: Scan) -> OrderedRows:
        """Add one column per scan."""
        return self._apply(
            lambda rows: self._scan_within(rows, self.key, scans),
            lambda rows: self._scan_slices(rows, scans),
        )

    def _apply(
        self, transform_whole: Transform, transform_sliced: Transform
    ) -> OrderedRows:
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )

    def _scan_within(
        self, rows: DataFrame, partition_by: Sequence[str], scans: Mapping[str, Scan]
    ) -> DataFrame:
        columns = {
            name: scan.over(
                scan.value, partition_by, self.order, end=0 if scan.total else -1
            )
            for name, scan in scans.items()
        }
        return rows.withColumns(columns)

    def _scan_slices(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        slice_key = [*self.key, _SLICE_COLUMN]
        partial_results = self._scan_within(rows, slice_key, scans)
        if self.border_keys is None:
            return partial_results

        # Each slice has at most two boundary keys, which bounds the size of both broadcasts.
        boundary_rows = rows.join(
            F.broadcast(self.border_keys), list(self.key), "left_semi"
        )
        slice_aggregates = boundary_rows.groupBy(slice_key).agg(
            *(scan.of_slice(self.order).alias(name) for name, scan in scans.items())
        )
        carry_columns = {
            f"_carried_{name}": scan.over(
                F.col(name), self.key, [_SLICE_COLUMN], end=-1
            )
            for name, scan in scans.items()
        }
        carry_rows = slice_aggregates.withColumns(carry_columns).drop(*scans)
        merged_columns = {
            name: scan.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        return (
            partial_results.join(F.broadcast(carry_rows), slice_key, "left")
            .withColumns(merged_columns)
            .drop(*carry_columns)
        )


def prepare_ordered_rows(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    source_keys: DataFrame | None = None,
) -> OrderedRows:
    """Prepare ``rows`` for scans per ``key``, or over all rows if the key is empty.

    Key columns must not be null. ``order_by`` sorts ascending with nulls first and must be unique
    within a key. Hot keys are detected in ``source_keys``, which holds some or all key columns of
    the source table. If it is omitted, all rows are sliced.
    """
    if source_keys is None:
        return _slice(rows, key, order_by)
    if not (hot_keys := get_hot_key_hashes(source_keys, source_keys.columns)):
        return OrderedRows(key, order_by, whole=rows)
    is_hot = key_hash_in(source_keys.columns, hot_keys)
    return replace(_slice(rows.where(is_hot), key, order_by), whole=rows.where(~is_hot))


def _slice(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> OrderedRows:
    """Range-partition and materialize ``rows`` so later passes and retries see the same slice boundaries."""
    observation = Observation()
    sliced = (
        rows.repartitionByRange(*key, *order_by)
        .withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), _GLOBAL_KEY_COLUMN: F.lit(0)}
        )
        .observe(
            observation, (F.min(_SLICE_COLUMN) < F.max(_SLICE_COLUMN)).alias("several")
        )
    )
    sliced = materialize(sliced, "slices")
    key = key or [_GLOBAL_KEY_COLUMN]
    last_keys = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(F.max(F.struct(*key)).alias("key"))
        .select("key.*")
    )
    return OrderedRows(
        key,
        order_by,
        sliced=sliced,
        border_keys=last_keys if observation.get["several"] else None,
    )
