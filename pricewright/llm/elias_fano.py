"""Compressed integer sequences with vectorized, in-place random access.

Each sequence is encoded as a single byte array, which may be a view of a memory-mapped file.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16
# Each value is read with a single 8-byte load and may start at any bit of the first byte.
_MAX_WIDTH = 56


class PackedInts:
    """Non-negative integers, bit-packed at a fixed width."""

    def __init__(self, encoded: np.ndarray):
        self.length, self.width = encoded[:_HEADER_BYTES].view("<i8").tolist()
        self.nbytes = _HEADER_BYTES + (self.length * self.width + 7) // 8 + 8
        self._loads = np.ndarray(
            self.nbytes - _HEADER_BYTES - 7, "<i8", encoded, _HEADER_BYTES, (1,)
        )

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Pack the lowest ``width`` bits of each value; defaults to the largest value's bit length."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        data = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : (width + 7) // 8]
        bits = np.unpackbits(data.ravel(), bitorder="little").reshape(
            len(data), 8 * data.shape[1]
        )
        header = np.array([len(values), width], "<i8").view(np.uint8)
        return np.concatenate(
            [
                header,
                np.packbits(bits[:, :width], bitorder="little"),
                np.zeros(8, np.uint8),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._loads[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """Elias-Fano encoding of n ascending integers below u, using about 2 + log2(u / n) bits each.

    The low bits are bit-packed and the high bits are unary-coded. The select indexes over the unary
    code are not stored; they are built lazily on first access.
    """

    def __init__(self, encoded: np.ndarray):
        self._low = PackedInts(encoded)
        self._unary = encoded[self._low.nbytes :]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_WIDTH
        )
        unary = np.zeros(len(values) + (max_value >> width) + 1, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        return np.concatenate([PackedInts.encode(values, width), np.packbits(unary)])

    def __len__(self) -> int:
        return self._low.length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._high_parts[positions].astype(np.int64) << self._low.width
            | self._low[positions]
        )

    def decoded(self) -> np.ndarray:
        return self[np.arange(len(self))]

    def successors(self, values: np.ndarray) -> np.ndarray:
        """Return the position of the first element >= each non-negative value, or ``len(self)`` if none."""
        high = values >> self._low.width
        low = values & ((1 << self._low.width) - 1)
        lower_bounds = self._first_with_high.take(high, mode="clip").astype(np.int64)
        count = self._first_with_high.take(high + 1, mode="clip") - lower_bounds
        active = np.flatnonzero(count)
        count, low = count[active], low[active]
        while len(active):
            half, start = count >> 1, lower_bounds[active]
            is_below = self._low[start + half] < low
            lower_bounds[active] = start + is_below * (count - half)
            remaining = np.flatnonzero(half)
            active = active[remaining]
            count = half[remaining]
            low = low[remaining]
        return lower_bounds

    def positions(self, values: np.ndarray) -> np.ndarray:
        """Return the first position of each non-negative value, or -1 if it is absent."""
        if not len(self):
            return np.full(len(values), -1)
        candidates = np.minimum(self.successors(values), len(self) - 1)
        return np.where(self[candidates] == values, candidates, -1)

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return _count_preceding_zeros(np.unpackbits(self._unary))

    @cached_property
    def _first_with_high(self) -> np.ndarray:
        return np.insert(_count_preceding_zeros(np.unpackbits(~self._unary)), 0, 0)


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Return the number of zeros before each set bit."""
    counts = np.flatnonzero(bits.view(bool))
    counts -= np.arange(len(counts))
    return counts.astype(np.uint32)
