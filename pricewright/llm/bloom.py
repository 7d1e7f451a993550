"""A lookup join that uses a Bloom filter to avoid shuffling most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.operators.bloom import MAX_BLOCKS, BloomFilter
from pricewright.operators.joins import salted_lookup, union_all
from pricewright.operators.skew import is_broadcastable
from pricewright.sources.scratch import materialize


def sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    origin: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` (one row per key, any size), optimized for a low match rate.

    Only rows that pass a Bloom filter reach the exact hash join. Hot keys are salted based on their
    frequency in ``origin``.
    """
    lookup_df = materialize(lookup_df, "lookup")
    candidates_df, unmatched_df = BloomFilter.of(
        lookup_df, key, max_blocks=max_blocks
    ).split(df)
    build_side_df = (
        lookup_df if is_broadcastable(lookup_df) else lookup_df.hint("shuffle_hash")
    )
    return union_all(
        [salted_lookup(candidates_df, build_side_df, key, "left", origin), unmatched_df]
    )
