"""Test that sketches and samples match exact results within their error bounds."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from pricewright import Book, open_book
from pricewright.reports import estimates
from pricewright.reports.estimates_sql import (
    EXACT_DISTINCT_COUNTS,
    SORTED_DRIFTS,
    TARGETS_BY_PRODUCT,
)
from pricewright.reports.previews import review_sample
from pricewright.reports.previews_sql import TARGETS_BY_STRATUM
from pricewright.schema import BOOK_TABLES
from tests.support import assert_same_rows, to_row_multiset, run_sql


def test_drift_quantiles_are_within_one_percentile(setup):
    spark, folder = setup
    drifts_by_division = defaultdict(list)
    for line in run_sql(SORTED_DRIFTS, folder).to_pylist():
        drifts_by_division[line["division_id"]].append(line["drift"])

    rows = sorted(estimates.drift_quantiles(spark, folder).collect())

    assert [row[:2] for row in rows] == [
        (division, p)
        for division in sorted(drifts_by_division)
        for p in estimates.PERCENTILES
    ]
    assert rows == sorted(rows, key=lambda row: (row.division_id, row.drift))
    for division, percentile, count, drift in rows:
        exact_drifts = drifts_by_division[division]
        min_rank = floor((percentile - 1) * count / 100)
        max_rank = ceil((percentile + 1) * count / 100)
        assert count == len(exact_drifts)
        assert (
            exact_drifts[max(min_rank, 1) - 1] - 1e-6
            <= drift
            <= exact_drifts[min(max_rank, count) - 1] + 1e-6
        )


def test_approx_distinct_counts_are_within_five_percent(setup):
    spark, folder = setup
    exact_counts = {
        row[:2]: row[2:]
        for row in to_row_multiset(run_sql(EXACT_DISTINCT_COUNTS, folder))
    }
    rows = estimates.approx_drift_reach(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for row in rows:
        assert row.line_count == exact_counts[row[:2]][0]
        assert row[3:] == pytest.approx(exact_counts[row[:2]][1:], rel=0.05, abs=3)


def test_frequent_products_have_at_least_one_percent_of_targets(setup):
    spark, folder = setup
    target_counts = dict(list(to_row_multiset(run_sql(TARGETS_BY_PRODUCT, folder))))
    total = sum(target_counts.values())
    expected = {
        (product, count, total): 1
        for product, count in target_counts.items()
        if count * 100 >= total
    }
    assert (
        to_row_multiset(estimates.frequent_mispriced_products(spark, folder))
        == expected
    )


def test_sample_has_up_to_25_distinct_targets_per_stratum(setup):
    spark, folder = setup
    population = to_row_multiset(run_sql(TARGETS_BY_STRATUM, folder))
    sample = to_row_multiset(review_sample(spark, folder))
    stratum_sizes = Counter(
        (division, product_type) for division, _, _, _, product_type, *_ in population
    )
    sample_sizes = Counter(
        (division, product_type) for division, _, _, _, product_type, *_ in sample
    )
    assert sample <= population
    assert sample_sizes == {
        stratum: min(size, 25) for stratum, size in stratum_sizes.items()
    }


def test_sample_depends_on_seed_but_not_row_order(spark, sample_folder):
    book = open_book(spark, sample_folder)
    repartitioned_book = Book.from_frames(
        spark, {table.name: book[table].repartition(7) for table in BOOK_TABLES}
    )
    sample_df = review_sample(spark, book)
    assert_same_rows(review_sample(spark, repartitioned_book), sample_df)
    assert to_row_multiset(review_sample(spark, book, seed=1)) != to_row_multiset(
        sample_df
    )
