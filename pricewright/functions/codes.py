"""Parse and match codes (divisions, order types, price lists, products) and comma-separated code lists."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_codes(text: str | None) -> list[str]:
    """Parse a comma-separated parameter into distinct codes, in order of first occurrence.

    Only leading and trailing spaces are stripped. An empty string gives ``[""]``; ``None`` gives ``[]``.
    """
    if text is None:
        return []
    return list(dict.fromkeys(token.strip(" ") for token in text.split(",")))


def split_codes(text: Column | str) -> Column:
    """Split a comma-separated column into trimmed tokens, keeping empty and duplicate tokens."""
    return F.transform(F.split(text, ","), lambda token: F.trim(token))


def normalize_code(code: Column | str) -> Column:
    """Uppercase ASCII letters and trim trailing spaces to match a case-insensitive database collation."""
    return F.translate(F.rtrim(code), ascii_lowercase, ascii_uppercase)


def is_in_codes(column: str, codes: list[str], fold: bool = False) -> Column:
    """Check whether a column's value is in ``codes``, normalizing both sides if ``fold`` is set."""
    if fold:
        return normalize_code(column).isin(
            [normalize_code(F.lit(code)) for code in codes]
        )
    # A SQL expression sends a long list to the JVM in one call; hex literals need no escaping.
    literals = ", ".join(f"string(X'{code.encode().hex()}')" for code in codes)
    return F.expr(f"{column} IN ({literals})") if codes else F.lit(False)
