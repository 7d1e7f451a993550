"""Skew-resistant joins and keyed updates.

Every join uses a *routing hash* of the key as its first join column, followed by the key itself.
Sort-merge joins have a fast path for comparing the first column, which would be wasted on an
order key because it starts with the low-cardinality division column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricewright.operators.bloom import BloomFilter
from pricewright.operators.skew import (
    key_hash_in,
    get_hot_key_hashes,
    is_broadcastable,
    key_hash,
    get_shuffle_partitions,
)
from pricewright.sources.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000
"""Maximum number of key hashes (eight bytes each) that ``prefilter`` broadcasts."""

MAX_PUSHED_CODES = 255
"""Maximum codes per column to push down to a scan. Longer lists slow planning, so they are left to the join."""

# Size salt buckets so that this many of them would fill an average partition.
_SPLITS_PER_PARTITION = 8
# Gives the Bloom filter a false positive rate of about 1%; the exact join removes the false positives.
_BITS_PER_KEY = 10
# A Bloom filter is a sixth of the size of the key hashes, but up to this count is not worth an extra job.
_SMALL_KEY_COUNT = 100_000
# Row limits for a broadcast and for a single-task join, regardless of file size.
_ROWS_PER_BROADCAST = 100_000
_ROWS_PER_TASK = 1_000_000

_ROUTING_HASH_COLUMN = "_route"
_SALT_COLUMN = "_salt"
_MATCHED_COLUMN = "_matched"

Prefilter = Callable[[DataFrame], DataFrame]
"""A key filter that keeps all matching rows but allows false positives, so an exact join must follow."""


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    the skewed partitions of ``rows``, but only if no other operator shares the join's two shuffles.
    They are shared if ``table`` was just grouped by the same key or the next step reuses the join's
    partitioning. The routing hash is specific to this join, which prevents both cases.
    """
    return (
        _with_routing_hash(rows, key)
        .join(_with_routing_hash(table, key), [_ROUTING_HASH_COLUMN, *key], how)
        .drop(_ROUTING_HASH_COLUMN)
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    distinct_by: Sequence[str] = (),
) -> DataFrame:
    """Run a ``lookup`` that detects hot keys by row count and salts them.

    AQE detects skew by compressed size, and rows that share a key can compress to almost nothing,
    especially duplicates. Joins of stored rows therefore do not rely on it.

    Keys are counted eagerly on a sample of ``rows`` or of their source table ``origin``, using
    whichever key columns it has. This pass is skipped if the inputs of either side are small
    enough to broadcast.

    The salt is a hash of the ``distinct_by`` columns. Without them, rows may be duplicates, so
    hot-key rows are distributed round-robin regardless of their source partition. Spark sorts rows
    before round-robin partitioning, so both methods are deterministic across task retries.
    """
    origin = rows if origin is None else origin
    skew_columns = [column for column in key if column in origin.columns]
    hot_keys = (
        {}
        if is_broadcastable(origin) or is_broadcastable(table)
        else get_hot_key_hashes(origin, skew_columns)
    )
    if not hot_keys:
        return lookup(rows, table, key, how)

    hashes_by_salt_count = defaultdict(list)
    total_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows)
    for hash_value, row_fraction in hot_keys.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(row_fraction * total_splits))
        ].append(hash_value)
    salt_count = F.coalesce(
        *(
            F.when(key_hash_in(skew_columns, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )
    if distinct_by:
        salted_rows = rows.withColumn(
            _SALT_COLUMN, F.pmod(key_hash(distinct_by), salt_count)
        )
    else:
        is_hot = key_hash_in(skew_columns, hot_keys)
        hot_rows = (
            rows.where(is_hot)
            .repartition(max(hashes_by_salt_count))
            .withColumn(_SALT_COLUMN, F.spark_partition_id() % salt_count)
        )
        salted_rows = hot_rows.union(
            rows.where(~is_hot).withColumn(_SALT_COLUMN, F.lit(0))
        )
    replicated_table = table.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup(salted_rows, replicated_table, [*key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_aggregates(
    rows: DataFrame,
    details: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    how: str = "left",
) -> DataFrame:
    """Aggregate ``details`` by key and join the result to ``rows``, which has one row per key.

    ``details`` is partially aggregated before its only shuffle, so it may be skewed.
    """
    aggregated = (
        _with_routing_hash(details, key)
        .groupBy(_ROUTING_HASH_COLUMN, *key)
        .agg(*aggregates)
    )
    return (
        _with_routing_hash(rows, key)
        .join(aggregated, [_ROUTING_HASH_COLUMN, *key], how)
        .drop(_ROUTING_HASH_COLUMN)
    )


def update_from(
    rows: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
    keep_unmatched: bool,
    unique: bool = False,
) -> DataFrame:
    """Apply ``assignments`` to the ``rows`` that match a ``source`` row on ``key``.

    Assignments can reference columns from both sides. Unmatched rows are dropped, or passed through
    unchanged with ``keep_unmatched``. Set ``unique`` if ``rows`` has no duplicate keys.
    """
    join_fn = lookup if unique else salted_lookup
    joined = join_fn(
        rows,
        source.withColumn(_MATCHED_COLUMN, F.lit(True)),
        key,
        "left" if keep_unmatched else "inner",
    )
    is_matched = F.col(_MATCHED_COLUMN)
    updates = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updates).drop(_MATCHED_COLUMN)


def replace_rows(
    rows: DataFrame,
    keys: DataFrame,
    new_rows: DataFrame,
    unique: bool = False,
    count: int | None = None,
    narrowed: bool = False,
) -> DataFrame:
    """Remove the ``rows`` that match ``keys`` and append ``new_rows``.

    ``keys`` has only the key columns and one or a few rows per key; ``count`` is its approximate row count,
    if known. Set ``unique`` if ``rows`` has no duplicate keys. A Bloom filter keeps most unmatched rows out
    of the shuffle at the cost of a second scan. Set ``narrowed`` to skip it if ``rows`` is already prefiltered.
    """
    key = keys.columns
    flagged_keys = keys.withColumn(_MATCHED_COLUMN, F.lit(True))
    candidates, unaffected = (
        (rows, rows.limit(0)) if narrowed else split_by_keys(rows, keys, key, count)
    )
    # Spark can push a later ``prefilter`` down through an outer join, but not through an anti join.
    joined = (
        lookup(candidates, flagged_keys, key, "left")
        if unique
        else salted_lookup(candidates, flagged_keys, key, "left", rows)
    )
    return union_all(
        [unaffected, joined.where(F.isnull(_MATCHED_COLUMN)), new_rows]
    ).selectExpr(rows.columns)


def split_by_keys(
    rows: DataFrame, others: DataFrame, key: Sequence[str], count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``others`` (about ``count`` rows).

    Only possible matches need to be shuffled for a join. They include all rows if either side is broadcastable.
    """
    if is_broadcastable(others) or is_broadcastable(rows):
        return rows, rows.limit(0)
    return BloomFilter.of(others, key, _BITS_PER_KEY, count=count).split(rows)


def semi_join(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key occurs in ``others``. Both sides may be skewed."""
    return salted_lookup(rows, others.select(*key).distinct(), key, "left_semi")


def prefilter(
    rows: DataFrame, others: DataFrame, count: int, key: Sequence[str]
) -> DataFrame:
    """Reduce later shuffles by dropping ``rows`` whose key is not among the ``count`` rows of ``others``.

    This is only an optimization and an exact join must follow: hashes can collide, and filtering is
    skipped if ``rows`` is broadcastable or ``count`` exceeds ``MAX_BROADCAST_KEYS``.
    """
    if count > MAX_BROADCAST_KEYS or is_broadcastable(rows):
        return rows
    hash_expr = F.xxhash64(*key)
    broadcast_hashes = F.broadcast(others.select(hash_expr.alias(_ROUTING_HASH_COLUMN)))
    return rows.join(
        broadcast_hashes, hash_expr == F.col(_ROUTING_HASH_COLUMN), "left_semi"
    )


def build_prefilter(others: DataFrame, count: int, key: Sequence[str]) -> Prefilter:
    """Build a reusable prefilter for any ``count``. Large key sets use a Bloom filter, materialized once."""
    if count <= _SMALL_KEY_COUNT:
        return partial(prefilter, others=others, count=count, key=key)
    bloom = BloomFilter.of(others, key, _BITS_PER_KEY, count=count)
    materialized_bloom = replace(bloom, blocks=materialize(bloom.blocks, "key-filter"))
    return lambda rows: (
        rows if is_broadcastable(rows) else materialized_bloom.split(rows)[0]
    )


def materialize_filtered(rows: DataFrame) -> DataFrame:
    """Materialize the filtered ``rows`` of a large table to avoid repeated full scans downstream."""
    if is_broadcastable(rows):
        return rows
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count("*").alias("count")), "narrowed"
    )
    row_count = observation.get["count"]
    if row_count <= _ROWS_PER_BROADCAST or not is_broadcastable(materialized):
        return materialized
    # The rows compress well enough to be mistaken for a small table, which would be broadcast and never salted.
    return never_broadcast(materialized) if row_count <= _ROWS_PER_TASK else rows


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of ``rows``, regardless of Spark's size estimates."""
    return rows.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _with_routing_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.withColumn(_ROUTING_HASH_COLUMN, key_hash(key))
