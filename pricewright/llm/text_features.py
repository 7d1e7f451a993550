"""Extract language-independent style features from text."""

from __future__ import annotations

import math
import operator
from functools import cache
from itertools import islice

import numpy as np

from pricewright.llm.characters import all_characters, code_points

FEATURES = (
    "length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "word_length",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    "finished_lines",
)

_CHUNK_SIZE = 1 << 20
# Any long text repeats words, so word repetition is counted per window. Phrases only repeat when copied.
_WINDOW_WORDS = 100
_PHRASE_WORDS = 4


def extract_features(text: str) -> list[float] | None:
    """Return the ``FEATURES`` of the full text, each in [0, 1], or None if it has no words."""
    words = text.split()
    if not words:
        return None
    chunks = (
        text[start : start + _CHUNK_SIZE] for start in range(0, len(text), _CHUNK_SIZE)
    )
    class_counts = sum(
        np.bincount(_build_char_class_table().take(code_points(chunk)), minlength=6)
        for chunk in chunks
    )
    spaces, capitals, other_letters, digits, punctuation, symbols = (
        class_counts.tolist()
    )
    non_space_chars = max(len(text) - spaces, 1)
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    windows = (
        words[start : start + _WINDOW_WORDS]
        for start in range(0, len(words), _WINDOW_WORDS)
    )
    phrases = zip(*(islice(words, offset, None) for offset in range(_PHRASE_WORDS)))
    phrase_hashes = np.sort(np.fromiter(map(hash, phrases), np.int64))
    return [
        min(math.log10(len(words)) / 2, 1.0),
        capitals / max(capitals + other_letters, 1),
        digits / non_space_chars,
        punctuation / non_space_chars,
        symbols / non_space_chars,
        min(non_space_chars / len(words) / 20, 1.0),
        np.count_nonzero((word_lengths == 2) | (word_lengths == 3)) / len(words),
        1 - sum(map(len, map(set, windows))) / len(words),
        sum(map(operator.eq, words, islice(words, 1, None))) / len(words),
        np.count_nonzero(phrase_hashes[1:] == phrase_hashes[:-1]) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith((".", "?", '"', "。")) for line in lines) / len(lines),
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    predicates = [np.char.isspace, np.char.isupper, np.char.isalpha, np.char.isdigit]
    is_punctuation = np.isin(
        characters.view(np.uint32), code_points(".,;:?'\"()-’“”«»。、")
    )
    return np.select(
        [*(predicate(characters) for predicate in predicates), is_punctuation],
        range(5),
        5,
    ).astype(np.uint8)
