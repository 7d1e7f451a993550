"""Detect and redact credentials using regex patterns and randomness tests."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.documents import replace_text
from pricewright.llm.expressions import extract_substrings, let, matches, prefix_scan
from pricewright.llm.randomness import compute_fdr_cutoffs, is_random_token

SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]

# Short assigned values are not secrets, but are filtered after matching so no other match starts inside them.
_LONG_VALUE_PATTERN = r"""^[^:=]*[:=] *+["']?+.{6}"""
# Java regex checks a class of individual characters with one lookup, but needs a separate call per range.
_TOKEN_PATTERN = f"[{ascii_letters}{digits}+/_-]{{20,}}"


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` of (kind, start, end), sorted by start, then kind.

    Offsets are zero-based code points, with an exclusive end. Each of the ``SECRET_PATTERNS`` is matched
    independently, so spans may overlap. A token of 20 or more base64 symbols not covered by such a span
    is reported as ``random`` if the randomness tests flag it at the corpus-wide ``false_discovery_rate``.
    Null and empty texts have no spans, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        _find_secret_spans(
            F.col("text"), _compute_cutoffs(docs, false_discovery_rate)
        ).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, marker: str = "<SECRET>", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` finds with ``marker``, merging those that overlap.

    ``n_chars`` is updated for redacted texts. Documents without secrets are returned unchanged.
    """
    spans = _find_secret_spans(
        F.col("text"), _compute_cutoffs(docs, false_discovery_rate)
    )
    scanned = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    redacted = replace_text(
        F.col("row"),
        docs.columns,
        _redact_spans(F.col("row.text"), F.col("spans"), marker),
    )
    row = F.when(F.size("spans") > 0, redacted).otherwise(F.col("row"))
    return scanned.select(row.alias("row")).select("row.*")


def _compute_cutoffs(docs: DataFrame, rate: float) -> dict[str, int]:
    return compute_fdr_cutoffs(
        docs.select(F.explode(_extract_tokens(F.col("text"))).alias("token")), rate
    )


def _extract_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _find_secret_spans(text: Column, cutoffs: Mapping[str, int]) -> Column:
    """Find secret spans. All kinds except assignments lie within a token, so most texts need only one scan."""

    def is_random(token: Column) -> Column:
        return is_random_token(token, cutoffs) if cutoffs else F.lit(False)

    def contains_secret(token: Column) -> Column:
        return (
            token.rlike(SECRET_PATTERNS["access"])
            | token.rlike(SECRET_PATTERNS["hex"])
            | is_random(token)
        )

    def locate_spans(flagged_text: Column) -> Column:
        assignments = matches(
            F.when(text.contains("=") | text.contains(":"), text),
            SECRET_PATTERNS["assign"],
        )
        matches_by_kind = {
            "assign": F.filter(
                assignments, lambda match: match["value"].rlike(_LONG_VALUE_PATTERN)
            ),
            "access": matches(flagged_text, SECRET_PATTERNS["access"]),
            "hex": matches(flagged_text, SECRET_PATTERNS["hex"]),
            RANDOM_KIND: F.filter(
                matches(flagged_text, _TOKEN_PATTERN),
                lambda match: is_random(match["value"]),
            ),
        }
        return _to_sorted_spans(matches_by_kind)

    return let(
        F.when(F.exists(_extract_tokens(text), contains_secret), text), locate_spans
    )


def _to_sorted_spans(matches_by_kind: Mapping[str, Column]) -> Column:
    """Combine matches of all kinds into sorted spans, dropping random ones covered by another span."""

    def to_sort_keys(kind: str) -> Column:
        rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
        return F.transform(
            matches_by_kind[kind],
            lambda match: F.struct(
                match.start.alias("start"), rank, match.end.alias("end")
            ),
        )

    def to_output_span(span: Column, prev_max_end: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[span["rank"]]
        keep = (kind != RANDOM_KIND) | (span.end > prev_max_end)
        return F.when(
            keep,
            F.struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            ),
        )

    sorted_spans = F.sort_array(F.concat(*map(to_sort_keys, matches_by_kind)))
    return let(
        sorted_spans,
        lambda spans: F.array_compact(
            F.zip_with(spans, _running_max_end(spans), to_output_span)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker``. Overlapping spans have no gap between them, so they share one marker."""
    gaps = extract_substrings(
        text, _running_max_end(spans), F.array_append(spans["start"], F.length(text))
    )
    return F.array_join(gaps, marker)
