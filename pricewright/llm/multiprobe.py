"""p-stable locality-sensitive hashing (LSH) of unit vectors, with multi-probe query sequences.

Each hash function quantizes a Gaussian projection into slots (Datar et al., 2004), and a table's bucket
combines the slots of several functions. If a query projects to x, the projection of a neighbour with
cosine similarity c is normal with mean c * x and variance 1 - c^2. This gives the probability that each
perturbed bucket contains the neighbour, and the most probable buckets are probed first
(Lv et al., "Multi-Probe LSH", 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np

MAX_PROBES = 1 << 20
"""Maximum buckets per query. A query that needs more gets no probes and falls back to exact search."""

_STEPS = np.arange(-2, 3)
_SLOTS_PER_DISTANCE = 1.5
# Probability that two vectors at the typical distance collide in a slot of that width.
_COLLISION_PROBABILITY = 0.507
_BUCKET_ROWS = 16


@dataclass(frozen=True)
class HashFamily:
    """An LSH family with ``tables`` tables, ``functions`` hash functions per table and slot ``width``."""

    tables: int
    functions: int
    width: float
    seed: int

    @classmethod
    def fitted(
        cls, num_rows: int, typical_distance: float, num_tables: int, seed: int
    ) -> HashFamily:
        """Create a family with enough hash functions to keep buckets small for ``num_rows`` rows."""
        num_functions = math.ceil(
            math.log(_BUCKET_ROWS / max(num_rows, 1), _COLLISION_PROBABILITY)
        )
        return cls(
            num_tables,
            max(num_functions, 1),
            _SLOTS_PER_DISTANCE * typical_distance,
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector (rows) in each table (columns)."""
        projections, offsets, coeffs = _sample_hash_parameters(self, vectors.shape[1])
        slots = np.floor(
            (vectors @ projections).reshape(-1, *offsets.shape) / self.width + offsets
        )
        return (slots.astype(np.int64) * coeffs[:, 1:]).sum(axis=2) + coeffs[:, 0]

    def probes(
        self, query: np.ndarray, cosine: float, miss_prob: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tables and buckets to probe for a miss rate of at most ``miss_prob`` at similarity ``cosine``.

        The query's home buckets come first, followed by the others in descending order of probability.
        """
        home_buckets, deltas, step_probs = self._perturbations(query, cosine)
        if np.prod(1 - step_probs.sum(axis=2).prod(axis=1)) >= miss_prob:
            return home_buckets[:0], home_buckets[:0]
        min_prob = step_probs.max(axis=2).prod(axis=1).max()
        while min_prob := min_prob / 4:
            tables, buckets, probs = _find_probable_buckets(
                min_prob, home_buckets, deltas, step_probs
            )
            if len(tables) > MAX_PROBES:
                break
            if np.prod(1 - np.bincount(tables, probs)) <= miss_prob:
                order = np.argsort(-probs)
                coverage = np.cumsum(
                    (tables[order, None] == np.arange(self.tables))
                    * probs[order, None],
                    0,
                )
                order = order[
                    : np.count_nonzero((1 - coverage).prod(axis=1) > miss_prob) + 1
                ]
                order = order[buckets[order] != home_buckets[tables[order]]]
                return np.append(np.arange(self.tables), tables[order]), np.append(
                    home_buckets, buckets[order]
                )
        return home_buckets[:0], home_buckets[:0]

    def _perturbations(
        self, query: np.ndarray, cosine: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the home buckets, plus the bucket delta and probability per table, function and step."""
        projections, offsets, coeffs = _sample_hash_parameters(self, len(query))
        projected = (query @ projections).reshape(offsets.shape)
        slots = np.floor(projected / self.width + offsets)
        edges = (
            (slots - offsets)[..., None] + np.append(_STEPS, _STEPS[-1] + 1)
        ) * self.width
        cdf = np.interp(
            (edges - cosine * projected[..., None]) / math.sqrt(1 - cosine**2),
            *_normal_cdf_table(),
        )
        return self.buckets(query[None])[0], coeffs[:, 1:, None] * _STEPS, np.diff(cdf)


def _find_probable_buckets(
    min_prob: float,
    home_buckets: np.ndarray,
    deltas: np.ndarray,
    step_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the table, bucket and probability of each perturbed bucket with probability >= ``min_prob``.

    Assuming the most probable step for each remaining function gives an upper bound, so candidates
    below ``min_prob`` can be pruned early.
    """
    max_probs = step_probs.max(axis=2)
    tables = np.arange(len(home_buckets))
    buckets = home_buckets
    probs = max_probs.prod(axis=1)
    for function, ratios in enumerate(
        (step_probs / max_probs[..., None]).swapaxes(0, 1)
    ):
        upper_bounds = probs[:, None] * ratios[tables]
        candidates, step = np.nonzero(upper_bounds >= min_prob)
        tables = tables[candidates]
        probs = upper_bounds[candidates, step]
        buckets = buckets[candidates] + deltas[tables, function, step]
    return tables, buckets, probs


@cache
def _sample_hash_parameters(
    family: HashFamily, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the projections, their offsets in slots, and the coefficients that hash slots to a bucket."""
    rng = np.random.default_rng([family.seed, dimensions])
    projections = rng.standard_normal((dimensions, family.tables * family.functions))
    offsets = rng.random((family.tables, family.functions))
    return (
        projections,
        offsets,
        rng.integers(1 << 62, size=(family.tables, family.functions + 1)),
    )


@cache
def _normal_cdf_table() -> tuple[np.ndarray, np.ndarray]:
    z_scores = np.linspace(-8, 8, 1601)
    return z_scores, np.array([NormalDist().cdf(z) for z in z_scores])
