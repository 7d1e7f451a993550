"""Hot key detection: find keys with too many rows to process in a single task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.sources.files import Files

# Samples about 2,000 rows per shuffle partition, or about 1,000 for a key at the hot key threshold.
_SAMPLE_BYTES_PER_PARTITION = 64 << 10
_MIN_SAMPLE_FRACTION = 1e-4
# A key with fewer sampled rows only looks skewed because a selective filter left a small sample.
_MIN_SAMPLED_ROWS = 10
_MAX_SAMPLED_FILES = 16

# Cache results per DataFrame and key so that the steps of a job share one sampling pass.
_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, float]]
] = WeakKeyDictionary()
_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def key_hash(key: Sequence[str]) -> Column:
    """Return the hash used to partition by ``key`` and to identify hot keys."""
    return F.expr(f"hash({', '.join(key)})")


def key_hash_in(key: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether the ``key_hash`` is in ``hashes``, which must not be empty."""
    return F.expr(f"hash({', '.join(key)}) IN ({', '.join(map(str, hashes))})")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has input files whose total size is within the session's broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    return threshold_bytes > 0 and 0 < _estimate_input_bytes(df) <= threshold_bytes


def get_hot_key_hashes(df: DataFrame, key: Sequence[str]) -> dict[int, float]:
    """Map the ``key_hash`` of each hot key to its fraction of the rows.

    A key is hot if it would fill at least half an average partition, so there are at most two per
    partition. Keys are counted eagerly on a sample, so ``df`` should be little more than a scan.
    A broadcastable table is treated as having no hot keys and is not read.
    """
    cache = _hot_key_cache.setdefault(df, {})
    if tuple(key) not in cache:
        cache[tuple(key)] = {} if is_broadcastable(df) else _sample_hot_keys(df, key)
    return cache[tuple(key)]


def _sample_hot_keys(df: DataFrame, key: Sequence[str]) -> dict[int, float]:
    num_partitions = get_shuffle_partitions(df)
    fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / (_estimate_input_bytes(df) + 1)
    )
    sample = df.select(*key).sample(
        min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0
    )
    counts = sample.select(key_hash(key).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).take(2 * num_partitions + 1))
    sample_size = top_counts.pop(None, 0)
    min_count = max(sample_size / (2 * num_partitions), _MIN_SAMPLED_ROWS)
    return {
        hash_value: count / sample_size
        for hash_value, count in top_counts.items()
        if count >= min_count
    }


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from a sample of its files, or return 0 if it has none."""
    if df not in _sizes:
        files = sorted(df.inputFiles())
        sample = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
        _sizes[df] = (
            sum(Files.size_of(df.sparkSession, sample))
            * len(files)
            // max(len(sample), 1)
        )
    return _sizes[df]
