"""Self-join of 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

Partition the bits into m groups and assign thresholds of at least -1 that sum to distance - m + 1.
Any pair within the distance is then within the threshold of at least one group. Every such allocation
is valid, so each fingerprint uses the one with the fewest estimated candidates and skips groups with
too many (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import Batches, sum_batch_counts, map_batches
from pricewright.operators.joins import lookup, never_broadcast
from pricewright.sources.scratch import materialize

BITS = 64

_HISTOGRAM_BITS = 11
# Relative cost of a probe: it shuffles a row, while a candidate only needs a comparison.
_CANDIDATES_PER_PROBE = 8
_PROBES_PER_BATCH = 1 << 18
_PROBE_SCHEMA = "bits long, bucket long, fingerprint long"


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    groups: int,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return every (fingerprint, neighbour) pair within ``max_distance``, possibly with duplicates.

    ``fingerprints`` must be distinct and is scanned several times. Buckets larger than ``max_bucket_size``
    are skipped. Their members probe every value within ``max_distance`` bit flips instead, which finds
    the same pairs and bounds the work per fingerprint. By default this fallback applies when it is cheaper.
    """
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    estimates = estimate_candidates(
        fingerprints,
        count,
        group_bits(_compute_bit_correlations(fingerprints, count), groups),
        max_distance,
    )

    def probe_groups(batches: Batches) -> Batches:
        for values in map(_get_fingerprints, batches):
            thresholds = allocate_thresholds(
                [group.costs(values) for group in estimates]
            )
            for group, group_thresholds in zip(estimates, thresholds):
                for threshold in np.unique(group_thresholds[group_thresholds >= 0]):
                    yield from _generate_probes(
                        values[group_thresholds == threshold], group.bits, threshold
                    )

    def probe_all_bits(batches: Batches) -> Batches:
        for values in map(_get_fingerprints, batches):
            yield from _generate_probes(values, range(BITS), max_distance)

    join_keys = ["bits", "bucket"]
    index = _build_index(fingerprints, [group.bits for group in estimates])
    probes = map_batches(fingerprints, probe_groups, _PROBE_SCHEMA)
    size_limit = max_bucket_size or _CANDIDATES_PER_PROBE * _hamming_ball_size(
        BITS, max_distance
    )
    oversized_buckets = materialize(
        index.groupBy(join_keys).count().where(F.col("count") > size_limit), "crowded"
    )
    if not oversized_buckets.isEmpty():
        members = (
            lookup(index, oversized_buckets, join_keys, "left_semi")
            .selectExpr("neighbour AS fingerprint")
            .distinct()
        )
        probes = probes.union(map_batches(members, probe_all_bits, _PROBE_SCHEMA))
        index = lookup(index, oversized_buckets, join_keys, "left_anti").union(
            _build_index(fingerprints, [range(BITS)])
        )
    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("neighbour")))
    # Spark estimates both sides to be as small as ``fingerprints``, although each has dozens of probes.
    candidates = lookup(probes, never_broadcast(index), join_keys)
    return candidates.where(hamming_distance.between(1, max_distance)).select(
        "fingerprint", "neighbour"
    )


def group_bits(correlations: np.ndarray, groups: int) -> list[list[int]]:
    """Partition the bits into evenly sized groups, greedily adding the bit most correlated with each group."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    remaining_bits, bit_groups = list(range(BITS)), []
    for size in map(len, np.array_split(remaining_bits, groups)):
        members = [
            remaining_bits.pop(
                abs_correlations[np.ix_(remaining_bits, remaining_bits)]
                .max(axis=0)
                .argmax()
            )
        ]
        while len(members) < size:
            members.append(
                remaining_bits.pop(
                    abs_correlations[np.ix_(members, remaining_bits)]
                    .sum(axis=0)
                    .argmax()
                )
            )
        bit_groups.append(members)
    return bit_groups


@dataclass(frozen=True)
class GroupEstimate:
    """Cost model for a bit group: per chunk, the fraction of fingerprints at each distance from each value."""

    bits: Sequence[int]
    shares: Sequence[np.ndarray]
    count: int

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate the search cost for each value (rows) at each threshold, starting at -1 (columns).

        Chunks are assumed to be independent, so their distance distributions are convolved.
        """
        num_distances = self.shares[0].shape[1]
        distance_pmf = np.tile(np.eye(1, num_distances), (len(values), 1))
        for chunk, fractions in zip(_split_bit_group(self.bits), self.shares):
            chunk_pmf = fractions[_project(values, chunk)]
            distance_pmf = np.stack(
                [
                    (distance_pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ],
                1,
            )
        probe_counts = np.array(
            [
                _hamming_ball_size(len(self.bits), threshold)
                for threshold in range(num_distances)
            ]
        )
        return np.pad(
            self.count * distance_pmf.cumsum(axis=1)
            + _CANDIDATES_PER_PROBE * probe_counts,
            [(0, 0), (1, 0)],
        )


def estimate_candidates(
    fingerprints: DataFrame,
    count: int,
    groups: Sequence[Sequence[int]],
    max_distance: int,
) -> list[GroupEstimate]:
    """Build each group's cost model from fixed-size histograms of all ``fingerprints``, one per chunk."""
    chunks = [chunk for bits in groups for chunk in _split_bit_group(bits)]
    num_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(
                    _project(_get_fingerprints(batch), chunk), minlength=num_bins
                )
                for chunk in chunks
            ]
        )

    def compute_distance_pmf(histogram: np.ndarray) -> np.ndarray:
        bins_by_distance = [
            np.arange(num_bins)[:, None] ^ _flip_masks(range(_HISTOGRAM_BITS), d)
            for d in range(max_distance + 1)
        ]
        return np.stack(
            [histogram[bins].sum(axis=1) for bins in bins_by_distance], axis=1
        ) / max(count, 1)

    histograms = iter(
        sum_batch_counts(
            fingerprints, compute_histograms, len(chunks) * num_bins
        ).reshape(-1, num_bins)
    )
    return [
        GroupEstimate(
            bits,
            [compute_distance_pmf(next(histograms)) for _ in _split_bit_group(bits)],
            count,
        )
        for bits in groups
    ]


def allocate_thresholds(costs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Choose the per-group thresholds that minimise each fingerprint's total cost.

    A threshold of t uses t + 1 units from a budget of distance + 1. The dynamic programming table
    holds the minimum cost of allocating each number of units to the groups processed so far.
    """
    num_fingerprints, num_options = costs[0].shape
    min_costs, choices = costs[0], [
        np.tile(np.arange(num_options), (num_fingerprints, 1))
    ]
    for group_costs in costs[1:]:
        split_costs = [
            group_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(num_options)
        ]
        choices.append(np.stack([cost.argmin(axis=1) for cost in split_costs], axis=1))
        min_costs = np.stack([cost.min(axis=1) for cost in split_costs], axis=1)
    remaining_units = np.full(num_fingerprints, num_options - 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(num_fingerprints), remaining_units]
        thresholds.insert(0, units - 1)
        remaining_units -= units
    return thresholds


def _compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (_get_fingerprints(batch)[:, None] >> np.arange(BITS) & 1).astype(float)
        return (bits.T @ bits).astype(np.int64).ravel()

    joint_probs = sum_batch_counts(
        fingerprints, count_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS) / max(count, 1)
    marginal_probs = joint_probs.diagonal()
    stddev = np.sqrt(np.maximum(marginal_probs * (1 - marginal_probs), 1e-12))
    return (joint_probs - np.outer(marginal_probs, marginal_probs)) / np.outer(
        stddev, stddev
    )


def _build_index(fingerprints: DataFrame, groups: Sequence[Sequence[int]]) -> DataFrame:
    masks = F.lit([_bitmask(bits) for bits in groups]).cast("array<long>")
    entries = fingerprints.select(
        F.explode(masks).alias("bits"), F.col("fingerprint").alias("neighbour")
    )
    return entries.selectExpr("bits", "neighbour & bits AS bucket", "neighbour")


def _generate_probes(
    values: np.ndarray, bits: Sequence[int], threshold: int
) -> Batches:
    mask = _bitmask(bits)
    flips = np.concatenate([_flip_masks(bits, count) for count in range(threshold + 1)])
    batch_size = max(_PROBES_PER_BATCH // len(flips), 1)
    for start in range(0, len(values), batch_size):
        batch_values = values[start : start + batch_size]
        buckets = ((batch_values & mask)[:, None] ^ flips).ravel()
        yield pa.record_batch(
            {
                "bits": np.full(len(buckets), mask),
                "bucket": buckets,
                "fingerprint": batch_values.repeat(len(flips)),
            }
        )


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()


def _split_bit_group(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _project(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> bits & 1) << np.arange(len(bits))).sum(axis=1)


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], count: int) -> np.ndarray:
    return np.fromiter(map(_bitmask, combinations(bits, count)), np.int64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, count) for count in range(radius + 1))
