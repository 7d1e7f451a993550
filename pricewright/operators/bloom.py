"""A blocked Bloom filter implemented with column expressions.

Each key sets one bit per word of a single 512-bit block, so a membership test reads only one block
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
"""Caps the broadcast bit array at 64 MiB. Exceeding its capacity only raises the false positive rate."""

_WORD_COLUMNS = [f"bloom_word_{i}" for i in range(8)]
_BLOCK_COLUMN = "bloom_block"


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with ``size`` blocks, stored as one row per non-empty block."""

    blocks: DataFrame
    size: int
    key: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
        count: int | None = None,
    ) -> BloomFilter:
        """Build a filter from all keys in ``df``. The false positive rate is about 0.1% at 16 bits per key.

        Eagerly counts the rows unless ``count`` is provided.
        """
        count = df.count() if count is None else count
        size = min(
            max(math.ceil(count * bits_per_key / (64 * len(_WORD_COLUMNS))), 1),
            max_blocks,
        )
        one = F.lit(1).cast("long")
        words = [
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
            for word, bit in _bit_positions(key)
        ]
        return cls(
            df.groupBy(_block_index(key, size).alias(_BLOCK_COLUMN)).agg(*words),
            size,
            key,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely absent."""
        bit_checks = [
            F.bit_get(word, bit) == 1 for word, bit in _bit_positions(self.key)
        ]
        might_contain = reduce(
            operator.and_,
            bit_checks,
            F.col(_BLOCK_COLUMN) == _block_index(self.key, self.size),
        )
        blocks = F.broadcast(self.blocks)
        return df.join(blocks, might_contain, "left_semi"), df.join(
            blocks, might_contain, "left_anti"
        )


def _block_index(key: Sequence[str], size: int) -> Column:
    return F.pmod(F.xxhash64(F.xxhash64(*key)), F.lit(size))


def _bit_positions(key: Sequence[str]) -> list[tuple[str, Column]]:
    digest = F.xxhash64(*key)
    return [
        (word, F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int"))
        for i, word in enumerate(_WORD_COLUMNS)
    ]
