"""Helpers for running NumPy on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pricewright.llm.expressions import empty_if_null

Batches = Iterator[pa.RecordBatch]

_ROW_BYTES = 16


def text_as_string() -> Column:
    """Return the ``text`` column with nulls and invalid UTF-8 replaced, so tasks can decode it."""
    return F.make_valid_utf8(empty_if_null(F.col("text"))).alias("text")


def text_as_bytes() -> Column:
    return empty_if_null(F.col("text")).cast("binary").alias("text")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the ``PYTHONPATH`` of workers that share the driver's filesystem.

    Without a shared filesystem, install it on the workers or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, import_root])
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def schema_without_text(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with ``text`` dropped and the fields in ``columns_ddl`` appended."""
    return StructType([*df.drop("text").schema, *DataType.fromDDL(columns_ddl)])


def map_texts(
    df: DataFrame, func: Callable[[list], dict[str, pa.Array]], columns_ddl: str
) -> DataFrame:
    """Apply ``func`` to each batch of texts, replacing ``text`` with the columns in ``columns_ddl``."""

    def map_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            yield append_columns(
                batch.drop_columns("text"), func(batch["text"].to_pylist())
            )

    return map_batches(df, map_partition, schema_without_text(df, columns_ddl))


def append_columns(batch: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **columns})


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Batches:
    """Rebatch rows, flushing as soon as ``text`` plus a per-row overhead reaches ``size`` bytes."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        start, consumed_bytes = 0, 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], size
    if buffer:
        yield pa.concat_batches(buffer)


def sum_batch_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum per-batch count vectors of length ``size``; only the final sum is collected to the driver."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(count_fn, batches), np.zeros(size, np.int64))
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": slots, "count": total[slots]})

    sums = (
        map_batches(df, sum_partition, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def occurrences(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices of each target in ``sorted_values``, and the match count per target."""
    starts = np.searchsorted(sorted_values, targets)
    lengths = np.searchsorted(sorted_values, targets, "right") - starts
    return concat_ranges(starts, lengths), lengths
