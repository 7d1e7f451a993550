"""Encode texts as n-gram windows of word codes and serialise the windows for transfer between tasks.

A *window* is n consecutive words. A window array has one row per position within the window and one
column per window. Each text starts and ends with ``END``, and positions past the end hold ``PAD``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

END, PAD = 0, 1
FIRST_WORD_CODE = 2

SHORT_CODE_LIMIT = 1 << 20
"""Frequent words are encoded by rank, below this limit. Other words are encoded by hash, at or above it."""


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: ``hashes`` has one entry per distinct word, and ``which`` indexes it per token."""

    hashes: np.ndarray
    which: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` by lowercasing A-Z and splitting on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
        )
        tokens = token_lists.flatten().dictionary_encode()
        distinct_words = tokens.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = (
            np.fromiter(
                map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
            )
            >> 1
        )
        token_counts = (
            pc.list_value_length(token_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(
            np.maximum(hashes.astype(np.int64), SHORT_CODE_LIMIT),
            tokens.indices.to_numpy(),
            token_counts,
        )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted ``hashes`` of the frequent words, and their short ``codes``."""

    hashes: np.ndarray
    codes: np.ndarray

    def windows(self, tokens: TokenizedTexts, order: int) -> np.ndarray:
        """Build one window per token: one at each text's start marker and one at each word."""
        codes = tokens.hashes.copy()
        if len(self.hashes):
            sort_indices = np.argsort(codes)
            vocab_indices = np.minimum(
                np.searchsorted(self.hashes, codes[sort_indices]), len(self.hashes) - 1
            )
            in_vocab = self.hashes[vocab_indices] == codes[sort_indices]
            codes[sort_indices[in_vocab]] = self.codes[vocab_indices[in_vocab]]
        windows = np.empty((order, len(tokens.which) + len(tokens.per_text)), np.int64)
        windows[0] = np.insert(
            codes[tokens.which], np.cumsum(tokens.per_text) - tokens.per_text, END
        )
        for position in range(1, order):
            windows[position] = np.roll(windows[0], -position)
            if position > 1:
                windows[position, windows[position - 1] < FIRST_WORD_CODE] = PAD
        return windows


def distinct(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct windows and the inverse indices that map each input window to them."""
    keys = np.zeros(windows.shape[1], np.int64)
    key_bound = 1
    for codes in windows:
        rare_indices = np.flatnonzero(codes >= SHORT_CODE_LIMIT)
        hashes, ranks = np.unique(codes[rare_indices], return_inverse=True)
        radix = SHORT_CODE_LIMIT + len(hashes)
        if key_bound * radix >= 1 << 63:
            keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
        keys *= radix
        keys += np.minimum(codes, SHORT_CODE_LIMIT)
        keys[rare_indices] += ranks
        key_bound *= radix
    sort_indices = np.argsort(keys)
    is_new = np.diff(keys[sort_indices], prepend=-1) != 0
    keys[sort_indices] = np.cumsum(is_new) - 1
    return windows.take(sort_indices[is_new], axis=1), keys


def iter_prefixes(
    windows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct prefixes of sorted windows, in order of increasing length.

    For each length, yield a mask of the windows that start a new prefix, the last word code of each
    prefix, and the index of its parent prefix (one word shorter).
    """
    is_new = np.arange(windows.shape[1]) == 0
    for codes in windows:
        is_new_parent, is_new = is_new, is_new.copy()
        is_new[1:] |= codes[1:] != codes[:-1]
        prefix_starts = np.flatnonzero(is_new)
        yield is_new, codes[prefix_starts], np.cumsum(is_new_parent[prefix_starts]) - 1


def cut(windows: np.ndarray, boundaries: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted windows at ``boundaries``, yielding (shard id, slice) for each non-empty shard."""
    offsets = np.rec.fromarrays(windows).searchsorted(np.rec.fromarrays(boundaries))
    offsets = np.concatenate([[0], offsets, [windows.shape[1]]])
    for shard in np.flatnonzero(np.diff(offsets)):
        yield int(shard), slice(offsets[shard], offsets[shard + 1])


def pack_windows(windows: np.ndarray, *extra_arrays: np.ndarray) -> bytes:
    """Serialise sorted windows and ``extra_arrays``, delta-encoding short codes that share a prefix."""
    short_codes = np.minimum(windows, SHORT_CODE_LIMIT).astype(np.int32)
    is_new_prefix = np.zeros(windows.shape[1], bool)
    deltas = []
    for codes in short_codes:
        deltas.append(
            np.where(is_new_prefix, codes, np.diff(codes, prepend=np.int32(0)))
        )
        is_new_prefix |= (deltas[-1] != 0) | (codes == SHORT_CODE_LIMIT)
    return pack_arrays(windows[short_codes == SHORT_CODE_LIMIT], *deltas, *extra_arrays)


def unpack_windows(parcel: bytes, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    hashes, *arrays = unpack(parcel)
    windows = np.stack(arrays[:order])
    is_new_prefix = np.zeros(windows.shape[1], bool)
    for deltas, codes in zip(arrays, windows):
        running_total = np.cumsum(deltas)
        codes[:] = running_total - np.maximum.accumulate(
            (running_total - deltas) * is_new_prefix
        )
        is_new_prefix |= (deltas != 0) | (codes == SHORT_CODE_LIMIT)
    windows[windows == SHORT_CODE_LIMIT] = hashes
    return windows, arrays[order:]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise arrays of non-negative integers, compressing each byte plane separately with zstd."""
    codec = pa.Codec("zstd", 1)
    header = []
    planes = []
    for array in arrays:
        byte_width = (int(array.max(initial=0)).bit_length() + 7) // 8
        byte_matrix = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize)
        )
        array_planes = [
            codec.compress(byte_matrix[:, byte_idx].copy(), asbytes=True)
            for byte_idx in range(byte_width)
        ]
        header += [len(array), byte_width, *map(len, array_planes)]
        planes += array_planes
    return b"".join([np.array([len(header), *header], "<u4").tobytes(), *planes])


def unpack(parcel: bytes) -> list[np.ndarray]:
    codec = pa.Codec("zstd")
    header_length = int.from_bytes(parcel[:4], "little")
    header = iter(np.frombuffer(parcel, "<u4", header_length, 4).tolist())
    start = 4 + 4 * header_length
    arrays = []
    for length in header:
        byte_matrix = np.zeros((length, 8), np.uint8)
        for byte_idx in range(next(header)):
            end = start + next(header)
            byte_matrix[:, byte_idx] = np.frombuffer(
                codec.decompress(parcel[start:end], length), np.uint8
            )
            start = end
        arrays.append(byte_matrix.view("<i8").ravel())
    return arrays
