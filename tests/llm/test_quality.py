"""Tests for the quality classifier's held-out accuracy and site priors, using synthetic text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm import quality
from pricewright.llm.quality import (
    drop_low_quality,
    fit_classifier,
    score_quality,
    extract_site,
)
from pricewright.llm.text_features import FEATURES, extract_features
from tests.llm.corpus import (
    assert_documents_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# (host, path): (document count, fraction of high-quality documents)
SITE_SPECS = {
    **{("good", path): (40, 0.95) for path in "abcdef"},
    **{("spam", path): (40, 0.05) for path in "abcdef"},
    ("mixed", "news"): (100, 0.9),
    ("mixed", "forum"): (100, 0.3),
    ("tiny", "a"): (1, 0.0),
}
SITES_TO_SCORE = [
    *SITE_SPECS,
    ("good", "new"),
    ("spam", "new"),
    ("tiny", "new"),
    ("unknown", "new"),
]


def get_site_columns():
    return F.col("source"), F.col("lang")


def junk(seed):
    words = prose(seed).split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:2] * 60),
    ]
    return Random(seed).choice(variants)


@pytest.fixture(scope="module")
def corpus():
    """Return documents and quality flags, with one unlabelled borderline text per site from ID 5000."""
    rows, quality_flags = [], []
    for (host, path), (count, good_fraction) in SITE_SPECS.items():
        for i in range(count):
            quality_flags.append(i < good_fraction * count)
            rows.append(
                make_document(
                    len(rows),
                    (prose if quality_flags[-1] else junk)(len(rows)),
                    path,
                    host,
                )
            )
    borderline_text = (
        prose("doubtful", 100) + " " + " | ".join(prose("menu", 25).split())
    )
    borderline_docs = [
        make_document(5000 + i, borderline_text, path, host)
        for i, (host, path) in enumerate(SITES_TO_SCORE)
    ]
    return [*rows, *borderline_docs, *make_edge_case_documents()], quality_flags


def labels(spark, quality_flags):
    valid_labels = [
        {"doc_id": doc_id, "quality": int(quality_flags[doc_id])}
        for doc_id in range(0, len(quality_flags), 3)
    ]
    invalid_labels = [
        {"doc_id": None, "quality": 0},
        {"doc_id": 1, "quality": None},
        {"doc_id": 77777, "quality": 0},
    ]
    return create_df(
        spark,
        [
            *valid_labels,
            *valid_labels[:5],
            *invalid_labels,
            {"doc_id": 9001, "quality": 1},
        ],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def rated(spark, corpus):
    rows, quality_flags = corpus
    scored_rows = score_quality(
        with_conflicting_columns(create_df(spark, rows)),
        labels(spark, quality_flags),
        *get_site_columns()
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= value <= 1 for row in scored_rows for value in row[1:]
    )
    return scored_rows


def test_classifies_held_out_documents_correctly(rated, corpus):
    quality_flags = corpus[1]
    held_out = [
        row
        for row in rated
        if row.doc_id in range(len(quality_flags)) and row.doc_id % 3
    ]
    assert [row.keep for row in held_out] == [
        quality_flags[row.doc_id] for row in held_out
    ]


def test_site_prior_determines_outcome_for_borderline_text(rated):
    by_site = {
        SITES_TO_SCORE[row.doc_id - 5000]: row
        for row in rated
        if row.doc_id in range(5000, 6000)
    }
    assert len({row.text_score for row in by_site.values()}) == 1
    assert by_site["good", "a"].keep and not by_site["spam", "a"].keep
    assert by_site["mixed", "news"].score > by_site["mixed", "forum"].score
    assert by_site["mixed", "forum"].path_prior == pytest.approx(0.3, abs=0.06)
    # An unseen path inherits its host's prior, which one low-quality document lowers less than 200 do.
    priors = [
        by_site[host, "new"].path_prior for host in ("spam", "tiny", "unknown", "good")
    ]
    assert priors == sorted(priors) and priors[0] < 0.25 and priors[-1] > 0.8


def test_texts_without_words_are_rejected(rated):
    assert {
        (row.score, row.keep) for row in rated if row.doc_id in (9001, 9002, 9003)
    } == {(0.0, False)}


def test_drop_low_quality_matches_keep_flag(cluster_like, corpus, rated):
    rows, quality_flags = corpus
    filtered_df = drop_low_quality(
        with_conflicting_columns(create_df(cluster_like, rows)),
        labels(cluster_like, quality_flags),
        *get_site_columns()
    )
    expected_ids = {row.doc_id for row in rated if row.keep}
    assert_documents_preserved(
        filtered_df,
        [row for row in rows if row["doc_id"] in expected_ids and row["text"]],
    )


def test_training_set_is_capped_at_max_examples(spark, corpus, monkeypatch):
    training_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_classifier",
        lambda *args: training_sizes.append(len(args[0])) or fit_classifier(*args),
    )
    score_quality(
        create_df(spark, corpus[0][:600]),
        labels(spark, corpus[1]),
        *get_site_columns(),
        max_examples=30
    )
    assert training_sizes == [30]


def test_empty_labels_keep_all_texts_and_empty_input_returns_no_rows(spark):
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    scored_df = score_quality(
        create_df(spark, [make_document(1, prose(1)), make_document(2, junk(2))]),
        empty_labels_df,
        *get_site_columns()
    )
    assert scored_df.select("score", "keep").collect() == [(0.5, True)] * 2
    assert score_quality(
        create_df(spark, []), empty_labels_df, *get_site_columns()
    ).isEmpty()


def test_single_class_labels_produce_finite_weights():
    features = np.array([extract_features(prose(seed)) for seed in range(20)])
    classifier = fit_classifier(features, np.ones(20))
    assert features.shape[1] == len(FEATURES)
    assert np.isfinite(classifier.weights).all()
    assert classifier.intercept > 0


def test_extract_site_returns_host_and_first_path_segment(spark):
    assert spark.range(1).select(
        *extract_site(F.lit("https://News.example/de/a/1"))
    ).first() == ("news.example", "de")
