"""Test nearest-neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import neighbours
from pricewright.llm.multiprobe import HashFamily
from pricewright.llm.neighbours import (
    recall_lower_bound,
    exact_neighbours,
    nearest_neighbours,
)
from tests.llm.corpus import create_df, with_conflicting_columns

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def vectors(spark, entries):
    return create_df(
        spark,
        [dict(zip(VECTORS_SCHEMA.names, entry)) for entry in entries],
        VECTORS_SCHEMA,
    )


def cosine_similarity(a, b):
    a, b = (np.array(vector, np.float32).astype(float) for vector in (a, b))
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))


def brute_force_neighbours(entries, query_stride, k):
    """Return (query_id, rank, vec_id) for the k nearest neighbours of each ID divisible by ``query_stride``."""
    return {
        (query_id, rank, vec_id)
        for query_id, query in entries
        if query_id % query_stride == 0
        for rank, (_, vec_id) in enumerate(
            sorted(
                (-cosine_similarity(query, vector), vec_id)
                for vec_id, vector in entries
                if vec_id != query_id
            )[:k],
            1,
        )
    }


def assert_ranked_exactly(results, entries, k):
    hits_by_query = defaultdict(list)
    vectors_by_id = dict(entries)
    for row in sorted(results):
        assert row.score == pytest.approx(
            cosine_similarity(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]),
            abs=1e-14,
        )
        hits_by_query[row.query_id].append((-row.score, row.vec_id, row.rank))
    assert all(
        [rank for *_, rank in sorted(hits)] == list(range(1, k + 1))
        for hits in hits_by_query.values()
    )


def compute_recall(results, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


@pytest.fixture(scope="module")
def entries():
    """Return (vec_id, embedding) pairs split equally among identical, clustered and random vectors."""
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(20, 24)).repeat(20, axis=0) + 0.3 * rng.normal(
        size=(400, 24)
    )
    embeddings = np.vstack(
        [np.ones((400, 24)), clustered, 50 * rng.normal(size=(400, 24))]
    )
    return list(enumerate(rng.permutation(embeddings).tolist()))


def test_recall_generalizes_beyond_sample_with_skewed_cells(cluster_like, entries):
    df = with_conflicting_columns(vectors(cluster_like, entries))
    search = nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), 5, sample_queries=30, cell_rows=40
    )
    results = search.neighbours.collect()
    assert len(results) == 5 * 120
    assert (
        min(
            search.recall,
            compute_recall(results, brute_force_neighbours(entries, 10, 5)),
        )
        >= 0.9
    )
    assert_ranked_exactly(results, entries, 5)


def test_tiled_exact_search_matches_brute_force(spark, entries):
    df = vectors(spark, entries[:300])
    results = exact_neighbours(
        df, df.where("vec_id % 3 = 0"), 5, cell_rows=25
    ).collect()
    assert sorted(row[:3] for row in results) == sorted(
        brute_force_neighbours(entries[:300], 3, 5)
    )


def test_search_expands_when_recall_is_below_target(spark, entries, monkeypatch):
    monkeypatch.setattr(neighbours, "_MISSES", (0.99,))
    df = vectors(spark, entries)
    search = nearest_neighbours(
        df, df.where("vec_id % 50 = 0"), 5, min_recall=1.0, tables=2
    )
    assert {row[:3] for row in search.neighbours.collect()} == brute_force_neighbours(
        entries, 50, 5
    )


def test_recall_lower_bound_rarely_accepts_search_below_target():
    rng = np.random.default_rng(1)
    recalls = rng.binomial(5, 0.895, 100_000) / 5
    samples = rng.choice(recalls, (1000, 128))
    assert np.mean(samples.mean(axis=1) >= 0.9) > 0.25
    assert (
        np.mean([recall_lower_bound(sample, len(recalls)) >= 0.9 for sample in samples])
        < 0.025
    )
    assert recall_lower_bound(recalls, len(recalls)) == recalls.mean()


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_entries = [
        (0, [1.0, 0.0]),
        (3, [2.0, 2.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [-3e38, 0.0]),
    ]
    edge_cases = [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (3, [0.0, -1.0]),
        *enumerate(INVALID_EMBEDDINGS, 10),
    ]
    df = vectors(spark, [*valid_entries, *edge_cases])
    results = nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 4"), 5
    ).neighbours.collect()
    cos_45 = pytest.approx(math.sqrt(0.5))
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, cos_45),
        (0, 2, 3, cos_45),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(
        vectors(spark, []), vectors(spark, []), 5
    ).neighbours.isEmpty()


@pytest.mark.parametrize("miss", [0.5, 0.1])
def test_probe_hit_rate_matches_estimate_with_few_false_positives(miss):
    rng = np.random.default_rng(1)
    family = HashFamily.fitted(100_000, math.sqrt(2), 4, seed=0)
    hits = []
    for _ in range(400):
        query, orthogonal = np.linalg.qr(rng.normal(size=(200, 2)))[0].T
        probed_buckets = family.probes(query, 0.8, miss)[1]
        hits.append(
            np.isin(
                family.buckets(np.array([0.8 * query + 0.6 * orthogonal, orthogonal])),
                probed_buckets,
            ).any(axis=1)
        )
    hit_rate, false_positive_rate = np.mean(hits, axis=0)
    assert (
        hit_rate == pytest.approx(1 - miss, abs=0.07)
        and false_positive_rate < hit_rate / 8
    )
