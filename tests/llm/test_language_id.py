"""Test rank-order language profiles against a string-based reference implementation."""

from collections import Counter

import pytest

from pricewright.llm.language_id import identify_languages, train_profiles
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

PROFILE_SIZE = 60


def build_reference_profile(text):
    gram_counts = Counter()
    word_counts = Counter(
        "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        ).split()
    )
    for word, count in word_counts.items():
        padded = f" {word} "
        for gram in (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ):
            gram_counts[gram] += count
    del gram_counts[" "]
    return {
        gram: rank
        for rank, gram in enumerate(
            sorted(gram_counts, key=lambda g: (-gram_counts[g], g))[:PROFILE_SIZE]
        )
    }


def predict_reference_language(text, profiles):
    if not (doc_profile := build_reference_profile(text)):
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(rank - ranks[gram]) if gram in ranks else PROFILE_SIZE
                for gram, rank in doc_profile.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return language, round(1 - distance / (PROFILE_SIZE * len(doc_profile)), 9)


@pytest.fixture(scope="module")
def training():
    return [
        *(
            make_document(i, prose(i, 80, lang), lang)
            for i in range(10)
            for lang in SYLLABLES
        ),
        *make_edge_case_documents(),
    ]


def test_predictions_match_reference_out_of_place_distance(spark, training):
    text_by_lang = {
        lang: " ".join(row["text"] or "" for row in training if row["lang"] == lang)
        for lang in SYLLABLES
    }
    reference_profiles = {
        lang: build_reference_profile(text) for lang, text in text_by_lang.items()
    }
    rows = [
        *training,
        make_document(50, "12 + 34!"),
        make_document(51, prose(1, 5, "de") + " " + prose(1, 400, "ru")),
    ]

    profiles = train_profiles(
        with_conflicting_columns(create_df(spark, training)), PROFILE_SIZE
    )
    predictions = identify_languages(
        with_conflicting_columns(create_df(spark, rows)), profiles
    ).collect()

    expected = Counter(
        (row["doc_id"], *predict_reference_language(row["text"], reference_profiles))
        for row in rows
    )
    assert (
        Counter((doc_id, lang, round(score, 9)) for doc_id, lang, score in predictions)
        == expected
    )
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (50, 51)
    } == {50: "und", 51: "ru"}


def test_breaks_ties_by_language_name(spark):
    profiles = train_profiles(
        create_df(
            spark,
            [make_document(1, "same text", "b"), make_document(2, "same text", "a")],
        )
    )
    assert profiles.nearest("same text") == ("a", 1.0)


def test_empty_profiles_or_input_identify_no_language(spark):
    profiles = train_profiles(create_df(spark, []))
    assert identify_languages(
        create_df(spark, [make_document(1, "text")]), profiles
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(create_df(spark, []), profiles).isEmpty()
