"""Replace PII with keyed, format-preserving pseudonyms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.documents import replace_text
from pricewright.llm.expressions import let, interleaved_spans, interleave_text
from pricewright.llm.feistel import permute
from pricewright.llm.pii_formats import FORMATS, PiiFormat

# Do not match inside a longer word or decimal number, but allow a time suffix after a date.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record each (kind, start, end) span in ``pii``.

    Each pseudonym is a valid value of the same kind with the same punctuation. For a given ``key``, the
    mapping is deterministic, one-to-one and independent of punctuation. It needs no lookup table or
    shuffle. The key appears in the query plan, so event logs must be protected as carefully as the
    key itself.

    Invalid matches, such as February 30, and null or empty texts are left unchanged and produce no
    ``pii`` spans. Offsets are code points in the output text, end-exclusive. ``n_chars`` is updated when
    the text changes. An existing ``pii`` column is overwritten. Empty input returns no rows.
    """
    return _rewrite_pii(docs, key, formats, inverse=False)


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Restore the values replaced by ``pseudonymize``, given the same ``key`` and ``formats``."""
    return _rewrite_pii(docs, key, formats, inverse=True)


def _rewrite_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    row = F.col("row")
    text = F.col("row.text")
    replacements = F.col("found")
    candidates = F.regexp_extract_all(
        F.when(text.rlike(r"[\d@]"), text).otherwise(""), F.lit(pattern), 0
    )

    def build_span(replacement: Column, offsets: Column) -> Column:
        span = F.struct(
            replacement.kind.alias("kind"),
            offsets.start.alias("start"),
            offsets.end.alias("end"),
        )
        return F.when(replacement.kind.isNotNull(), span)

    annotated_docs = (
        docs.select(F.struct("*").alias("row"))
        .withColumn(
            "found",
            F.transform(
                candidates, lambda value: _replace_match(value, key, formats, inverse)
            ),
        )
        .withColumn(
            "gaps",
            F.split(F.when(F.size(replacements) > 0, text).otherwise(""), pattern),
        )
        .withColumn(
            "pii",
            F.array_compact(
                F.zip_with(
                    replacements,
                    interleaved_spans(F.col("gaps"), replacements["value"]),
                    build_span,
                )
            ),
        )
    )
    updated_row = replace_text(
        row, docs.columns, interleave_text(F.col("gaps"), replacements["value"])
    )
    result = (
        F.when(F.size("pii") > 0, updated_row)
        .otherwise(row)
        .withField("pii", F.col("pii"))
    )
    return annotated_docs.select(result.alias("row")).select("row.*")


def _replace_match(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return the replacement (kind, value) for a match, or a null kind and the original value if it is invalid."""
    format_matches = [
        F.when(value.rlike(rf"^(?:{fmt.pattern})\z"), F.when(fmt.valid(value), idx))
        for idx, fmt in enumerate(formats)
    ]

    def build_replacement(format_idx: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_idx == idx, build_expr(fmt))
                    for idx, fmt in enumerate(formats)
                )
            )

        def permute_digits(radices: Column) -> Column:
            return permute(
                dispatch_by_format(lambda fmt: fmt.digits(value)),
                radices,
                kind,
                key,
                inverse,
            )

        kind = F.get(F.lit([fmt.kind for fmt in formats]), format_idx)
        permuted_digits = let(
            dispatch_by_format(lambda fmt: fmt.radices(value)), permute_digits
        )
        replacement = let(
            permuted_digits,
            lambda digits: dispatch_by_format(lambda fmt: fmt.write(value, digits)),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(format_idx.isNull(), value).otherwise(replacement).alias("value"),
        )

    return let(F.coalesce(*format_matches), build_replacement)
