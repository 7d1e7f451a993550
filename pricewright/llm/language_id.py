"""Identify languages by the rank order of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). N-grams of one to three
characters are extracted from lowercased, space-padded words. Each n-gram is packed into one integer
at 21 bits per character. Frequency ties are broken by ascending n-gram order.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    occurrences,
    rebatch_by_bytes,
    text_as_string,
)
from pricewright.llm.characters import SPACE, folded
from pricewright.sources.scratch import materialize

UNDETERMINED = "und"

MAX_PROFILE_ENTRIES = 2_000_000
"""Maximum number of n-grams across all profiles, which limits the broadcast size."""

_CHUNK_SIZE = 1 << 17


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams per language, sorted by n-gram, with their language and rank."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    language_of: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_indices = np.argsort(-counts, kind="stable")[: self.size]
        text_ranks = np.argsort(top_indices)
        matches, match_counts = occurrences(
            self.ngrams, ngrams[top_indices[text_ranks]]
        )
        # An n-gram missing from a profile gets the maximum out-of-place penalty, so it contributes zero.
        match_scores = self.size - np.abs(
            self.ranks[matches] - text_ranks.repeat(match_counts)
        )
        similarity = np.bincount(
            self.language_of[matches], match_scores, len(self.languages)
        )
        return self.languages[similarity.argmax()], float(similarity.max()) / (
            self.size * len(top_indices)
        )


def train_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build an n-gram profile of ``text`` for each ``lang``, ignoring rows that are missing either."""

    def count_by_language(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, 4 << 20):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = count_ngrams(" ".join(texts))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "n": counts,
                    }
                )

    labelled = docs.where(F.isnotnull("lang")).select("lang", text_as_string())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    counts = map_batches(
        labelled, count_by_language, "lang string, ngram long, n long"
    ).groupBy("lang", "ngram")
    top_ngrams = (
        counts.agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= size)
    )
    top_ngrams = materialize(top_ngrams, "profiles")
    if (num_entries := top_ngrams.count()) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"{num_entries} n-grams are too many for the profiles; is lang a language?"
        )
    table = top_ngrams.toArrow().sort_by("ngram")
    languages, language_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        list(languages),
        size,
        table["ngram"].to_numpy(),
        language_ids,
        table["rank"].to_numpy() - 1,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document, based only on its full text.

    Predicts the language whose profile has the smallest out-of-place distance to the text's profile,
    breaking ties by name. The score is 1 - distance / maximum distance. Returns ``und`` and 0 if the
    text is null or has no letters, or if ``profiles`` contains no languages. Empty input returns
    no rows.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: list[str]) -> dict[str, pa.Array]:
        languages, scores = zip(*map(profiles_bc.value.nearest, texts))
        return {"lang_pred": pa.array(languages), "score": pa.array(scores)}

    return map_texts(
        docs.select("doc_id", text_as_string()),
        predict,
        "lang_pred string, score double",
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of ``text`` and their counts."""
    padded = f"  {text} "
    chunks = (
        padded[start : start + _CHUNK_SIZE + 2]
        for start in range(0, len(padded) - 2, _CHUNK_SIZE)
    )
    chunk_counts = [
        np.unique(_extract_ngrams(chunk), return_counts=True) for chunk in chunks
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Extract the n-grams around each character, using the first and last characters only as context."""
    codes = folded(chunk, keep_digits=False).astype(np.int64)
    is_letter = codes != SPACE
    unigrams = codes << 42
    bigrams = unigrams[:-1] | codes[1:] << 21
    trigrams = bigrams[:-1] | codes[2:]
    in_word = is_letter[1:-1]
    return np.concatenate(
        [
            unigrams[1:-1][in_word],
            bigrams[1:][in_word | is_letter[2:]],
            trigrams[in_word],
        ]
    )
