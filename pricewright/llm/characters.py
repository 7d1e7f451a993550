"""Convert text to code point arrays and classify characters with lookup tables."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

SPACE = ord(" ")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def folded(text: str, keep_digits: bool) -> np.ndarray:
    """Return one code point per character, with letters lowercased and the rest replaced by spaces.

    Digits are preserved if ``keep_digits`` is set.
    """
    return _build_folding_table(keep_digits).take(code_points(text))


@cache
def _build_folding_table(keep_digits: bool) -> np.ndarray:
    characters = all_characters()
    keep_mask = (
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters)
    )
    table = np.where(keep_mask, characters.view(np.uint32), SPACE).astype(np.uint32)
    for uppercase_code in np.flatnonzero(keep_mask & np.char.istitle(characters)):
        table[uppercase_code] = ord(chr(uppercase_code).lower()[0])
    return table
