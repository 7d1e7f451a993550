"""A single shard of an n-gram trie with Elias-Fano encoded levels.

Level d stores the (d + 1)-grams in sorted order. Its *pointers* are the start offsets of each
context's successors. Its *words* are word IDs offset by the last value before their context's
successor range, so the level forms one increasing sequence (Pibiri and Venturini, "Efficient Data
Structures for Massive N-Gram Datasets", 2017).

Probabilities are quantized to integer *codes*: ``round(-log10(p) * QUANTIZATION_STEPS)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from pricewright.llm.elias_fano import EliasFano, PackedInts
from pricewright.llm.ngrams import PAD, SHORT_CODE_LIMIT, iter_prefixes

QUANTIZATION_STEPS = 64

Arrays = dict[str, np.ndarray]


class Trie:
    """N-gram trie for one shard. A *node* is an n-gram's index within its level, or -1 if missing."""

    def __init__(self, arrays: Arrays, order: int):
        self.order = order
        self._rare = EliasFano(arrays["rare"])
        self._pointers = [
            EliasFano(arrays[f"pointers{level}"]) for level in range(order)
        ]
        self._words = [EliasFano(arrays[f"words{level}"]) for level in range(order)]

    @staticmethod
    def encode(
        windows: np.ndarray, counts: np.ndarray
    ) -> tuple[Arrays, list[np.ndarray]]:
        """Encode distinct, sorted windows. Return the trie arrays and each node's count, by level."""
        rare = np.sort(windows[windows >= SHORT_CODE_LIMIT])
        rare = rare[np.diff(rare, prepend=0) != 0]
        arrays = {"rare": EliasFano.encode(rare)}
        node_counts = []
        parent_is_valid = np.ones(1, bool)
        for level, (is_new, codes, parents) in enumerate(iter_prefixes(windows)):
            is_valid = codes != PAD
            node_counts.append(
                np.add.reduceat(counts, np.flatnonzero(is_new))[is_valid]
            )
            successors = np.bincount(parents[is_valid], minlength=len(parent_is_valid))[
                parent_is_valid
            ]
            pointers = _prepend_zero(successors.cumsum())
            ids = codes[is_valid]
            hashed_idx = np.flatnonzero(ids >= SHORT_CODE_LIMIT)
            ids[hashed_idx] = SHORT_CODE_LIMIT + np.searchsorted(rare, ids[hashed_idx])
            deltas = np.diff(ids, prepend=0)
            range_starts = pointers[:-1][successors > 0]
            deltas[range_starts] = ids[range_starts] + 1
            arrays[f"pointers{level}"] = EliasFano.encode(pointers)
            arrays[f"words{level}"] = EliasFano.encode(_prepend_zero(deltas.cumsum()))
            parent_is_valid = is_valid
        return arrays, node_counts

    def walk(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, a mask of the sorted windows that start a new prefix and those prefixes' nodes."""
        nodes = np.zeros(1, np.int64)
        for level, (is_new, codes, parents) in enumerate(iter_prefixes(windows)):
            nodes = self._successor(level, nodes[parents], self._ids(codes))
            yield is_new, nodes

    def successor_counts(self, level: int, nodes: np.ndarray) -> np.ndarray:
        pointers = self._pointers[level + 1]
        return pointers[nodes + 1] - pointers[nodes]

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        hashed_idx = np.flatnonzero(codes >= SHORT_CODE_LIMIT)
        positions = self._rare.positions(codes[hashed_idx])
        ids = codes.copy()
        ids[hashed_idx] = np.where(positions < 0, -1, SHORT_CODE_LIMIT + positions)
        return ids

    def _successor(
        self, level: int, contexts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Look up each word's node, offsetting its ID by the base value of its context's successor range."""
        pointers = self._pointers[level]
        words = self._words[level]
        valid_idx = np.flatnonzero((contexts >= 0) & (ids >= 0))
        valid_contexts = contexts[valid_idx]
        positions = words.positions(
            words[pointers[valid_contexts]] + ids[valid_idx] + 1
        )
        nodes = np.full(len(ids), -1)
        nodes[valid_idx] = np.where(
            (positions > 0) & (positions <= pointers[valid_contexts + 1]),
            positions - 1,
            -1,
        )
        return nodes


class Weights:
    """Interpolated absolute discounting weights for the nodes of a trie.

    With discount D, an n-gram's discounted probability is (count - D) / context count. A context's
    backoff weight is D * number of successors / context count. Unigrams keep their exact counts.
    """

    def __init__(self, arrays: Arrays, order: int):
        self._word_counts = EliasFano(arrays["counts0"])
        self._shares = {
            level: PackedInts(arrays[f"shares{level}"]) for level in range(1, order)
        }
        self._backoffs = {
            level: PackedInts(arrays[f"backoffs{level}"]) for level in range(order - 1)
        }

    @staticmethod
    def encode(
        trie: Trie,
        counts: Sequence[np.ndarray],
        discounts: Sequence[float],
        global_totals: Mapping[tuple[int, int], tuple[int, int]],
    ) -> Arrays:
        """Encode the weights. ``global_totals`` maps each cross-shard (level, node) to its (count, successors)."""
        local_successors = [
            trie.successor_counts(level, np.arange(len(arr)))
            for level, arr in enumerate(counts[:-1])
        ]
        counts, successors = [arr.copy() for arr in counts], [
            arr.copy() for arr in local_successors
        ]
        for (level, node), totals in global_totals.items():
            counts[level][node], successors[level][node] = totals
        arrays = encode_counts(counts[:1])
        for level, discount in enumerate(discounts):
            backoffs = np.where(
                successors[level] > 0, discount * successors[level] / counts[level], 1.0
            )
            discounted_probs = (counts[level + 1] - discount) / counts[level].repeat(
                local_successors[level]
            )
            arrays[f"backoffs{level}"] = PackedInts.encode(_quantize(backoffs))
            arrays[f"shares{level + 1}"] = PackedInts.encode(
                _quantize(discounted_probs) + 1
            )
        return arrays

    def of(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's value and backoff code, or zeros for a missing node.

        The value is the unigram count at level 0 and the discounted probability code + 1 above it.
        """
        values, backoffs = np.zeros((2, len(nodes)), np.int64)
        valid_idx = np.flatnonzero(nodes >= 0)
        nodes = nodes[valid_idx]
        if level:
            values[valid_idx] = self._shares[level][nodes]
        else:
            values[valid_idx] = self._word_counts[nodes + 1] - self._word_counts[nodes]
        if level in self._backoffs:
            backoffs[valid_idx] = self._backoffs[level][nodes]
        return values, backoffs


def decode_discounted_probs(codes: np.ndarray) -> np.ndarray:
    return np.append(0.0, _dequantization_table(codes))[codes]


def decode_backoff_weights(codes: np.ndarray) -> np.ndarray:
    return _dequantization_table(codes)[codes]


def encode_counts(counts: Sequence[np.ndarray]) -> Arrays:
    return {
        f"counts{level}": EliasFano.encode(_prepend_zero(arr.cumsum()))
        for level, arr in enumerate(counts)
    }


def decode_counts(arrays: Arrays) -> list[np.ndarray]:
    return [
        np.diff(EliasFano(arrays[f"counts{level}"]).decoded())
        for level in range(len(arrays))
    ]


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-QUANTIZATION_STEPS * np.log10(probabilities)).astype(np.int64)


def _dequantization_table(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (-np.arange(int(codes.max(initial=0)) + 1) / QUANTIZATION_STEPS)


def _prepend_zero(values: np.ndarray) -> np.ndarray:
    return np.insert(values, 0, 0)
