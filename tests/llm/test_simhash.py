"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewright.llm.pigeonhole import (
    allocate_thresholds,
    estimate_candidates,
    group_bits,
    find_near_pairs,
)
from pricewright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from pricewright.sources.scratch import materialize
from tests.llm.corpus import (
    assert_documents_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    tokenize,
)

FINGERPRINTS_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def compute_reference_fingerprint(text):
    words = tokenize(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def compute_reference_components(rows):
    """Return (doc_id, fingerprint, component_id, minimum fingerprint in the component) for each row."""
    fingerprints = [compute_reference_fingerprint(row["text"]) for row in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row["doc_id"], fp)
        for row, fp in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ):
        min_doc_ids.setdefault(min(components[value]), doc_id)
    return [
        (row["doc_id"], fp, min_doc_ids.get(min(components[fp])), min(components[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


def signed(value):
    return value - (value >> 63 << 64)


def create_fingerprints_df(spark, values):
    return create_df(
        spark, [{"fingerprint": signed(value)} for value in values], FINGERPRINTS_SCHEMA
    )


@pytest.fixture(scope="module")
def rows():
    words = prose("chain", 2500).split()
    near_duplicates = []
    for step in range(40):
        words[step * 50] = f"edit{step}"
        near_duplicates.append(make_document(200 - step, " ".join(words)))
    duplicates = [
        make_document(300 + i, prose("copied").upper() if i else prose("copied"))
        for i in range(30)
    ]
    return [
        *(make_document(doc_id, prose(doc_id)) for doc_id in range(20)),
        *near_duplicates,
        *duplicates,
        *make_edge_case_documents(),
    ]


def test_groups_match_brute_force_reference(spark, rows):
    expected = compute_reference_components(rows)
    actual = near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(entry[:3] for entry in expected)
    assert (
        len({entry[1] for entry in expected})
        > len({entry[3] for entry in expected}) + 5
    )


def test_deduplication_keeps_one_row_per_group(cluster_like, rows):
    representatives = {
        component: row
        for row, (doc_id, _, min_doc_id, component) in zip(
            rows, compute_reference_components(rows)
        )
        if doc_id == min_doc_id
    }
    assert_documents_preserved(
        drop_near_duplicates(with_conflicting_columns(create_df(cluster_like, rows))),
        representatives.values(),
    )


def test_per_document_tables_are_not_broadcast(spark, capsys):
    near_duplicate_groups(
        create_df(spark, [make_document(doc_id, prose(doc_id)) for doc_id in range(5)])
    ).explain()
    assert (
        re.findall(r"(\w+Join) .*Inner", capsys.readouterr().out)
        == ["SortMergeJoin"] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).isEmpty()


def test_single_shingle_fingerprint_equals_its_hash(spark):
    assert (
        fingerprint(b" Just\tTWO ", 3)
        == spark.range(1).select(F.xxhash64(F.lit("just two"))).first()[0]
    )


@pytest.mark.parametrize(
    "distance, groups, max_bucket",
    [(2, 2, None), (3, 3, None), (2, 2, 3), (0, 1, None)],
)
def test_finds_all_near_pairs_with_skewed_bits(spark, distance, groups, max_bucket):
    rng = Random(1)
    fingerprints = {
        rng.getrandbits(64) & mask
        for mask in (2**64 - 1, 0x5555, 0xFF << 56)
        for _ in range(250)
    }
    fingerprints |= {
        fp ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for fp in sorted(fingerprints)
    }
    expected = {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    actual = find_near_pairs(
        create_fingerprints_df(spark, fingerprints), distance, groups, max_bucket
    ).collect()
    assert set(map(frozenset, actual)) == expected


@pytest.mark.parametrize("max_bucket", [None, 3])
def test_probes_from_small_file_are_not_broadcast(spark, capsys, max_bucket):
    find_near_pairs(
        materialize(create_fingerprints_df(spark, range(200)), "prints"),
        2,
        2,
        max_bucket,
    ).explain()
    assert re.findall(r"(\w+Join) .*Inner", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


def test_correlated_bits_are_grouped_together():
    parity = np.arange(64) % 2
    groups = group_bits(np.where(parity[:, None] == parity, -0.9, 0.05), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_constant_bit_group_is_not_probed(spark):
    fingerprints = np.random.default_rng(1).integers(2**32, size=20_000)
    estimates = estimate_candidates(
        create_fingerprints_df(spark, fingerprints.tolist()),
        20_000,
        [range(32), range(32, 64)],
        2,
    )
    low_bit_thresholds, high_bit_thresholds = allocate_thresholds(
        [estimate.costs(fingerprints[:50]) for estimate in estimates]
    )
    assert set(low_bit_thresholds) == {2} and set(high_bit_thresholds) == {-1}


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 40, 5)).cumsum(axis=2)
    allocations = np.array(allocate_thresholds(list(costs))) + 1
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row in range(40):
        assert tuple(allocations[:, row]) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, allocation].sum(),
        )
