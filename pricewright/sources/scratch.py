"""Write intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.files import PrivateFolder

_folders_to_clean_up: ContextVar[list[PrivateFolder] | None] = ContextVar(
    "scratch folders", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below the shared folder that the session names in ``spark.checkpoint.dir``."""
    scratch_dir = PrivateFolder(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/pricewright/{label}"
    )
    if (cleanup_dirs := _folders_to_clean_up.get()) is not None:
        cleanup_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit.

    Directories created outside such a block are kept, as DataFrames reading them may still be in use.
    """
    cleanup_dirs: list[PrivateFolder] = []
    token = _folders_to_clean_up.set(cleanup_dirs)
    try:
        yield
    finally:
        _folders_to_clean_up.reset(token)
        for scratch_dir in cleanup_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Writes to Parquet instead of caching, so the result survives executor loss, downstream reads
    benefit from column pruning, and Spark chooses join strategies based on its actual size.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(
        prefix="pricewright-", ignore_cleanup_errors=True
    )
