"""String and array column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_CHUNK_BITS = 8


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning zero for null."""
    # Prepend a dummy word to absorb any leading whitespace.
    return (
        count_matches(F.concat(F.lit("- "), empty_if_null(text)), _WORD_AND_SPACE) - 1
    ).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of ``pattern``, which together must cover the whole text.

    ``regexp_count`` would collect them into an array first, using many times the text's memory.
    """
    return F.octet_length(F.regexp_replace(text, pattern, "-"))


def empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would re-evaluate it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, combining each array element with all preceding ones.

    The stride doubles on every pass to avoid quadratic time on long arrays.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(initial: Column) -> Column:
        last_pass = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1))))
        strides = F.transform(
            F.sequence(F.lit(0), last_pass),
            lambda step: F.pow(F.lit(2), step).cast("int"),
        )
        return F.aggregate(strides, initial, scan_step)

    return let(values, scan)


def interleave_text(gaps: Column, values: Column) -> Column:
    """Interleave ``gaps`` and ``values`` into a string; ``gaps`` has one more element than ``values``."""
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substring for each ``[start, end)`` code point range, or null if ``end < start``.

    ``substring`` scans from the start of the text on every call, and an array of single characters uses
    many times the text's memory, so each substring is assembled from short chunks instead.
    """
    chunk_size = 1 << _CHUNK_BITS

    def extract_from_chunks(chunks: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            chunk_indices = F.sequence(
                F.shiftright(start, _CHUNK_BITS), F.shiftright(end, _CHUNK_BITS)
            )
            joined_chunks = F.array_join(
                F.transform(chunk_indices, lambda i: F.get(chunks, i)), ""
            )
            return F.when(
                end >= start,
                F.substring(joined_chunks, start % chunk_size + 1, end - start),
            )

        return F.zip_with(starts, ends, extract_span)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_size}}}"), 0),
        extract_from_chunks,
    )


def interleaved_spans(gaps: Column, values: Column) -> Column:
    """Return the (start, end, value) span of each value in the output of ``interleave_text``.

    Offsets are in code points, and ``end`` is exclusive.
    """
    preceding_gaps = F.slice(gaps, 1, F.size(values))
    segment_lengths = F.zip_with(
        preceding_gaps, values, lambda gap, value: F.length(gap) + F.length(value)
    )

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return F.zip_with(values, prefix_scan(segment_lengths, operator.add), build_span)


def matches(text: Column, pattern: str) -> Column:
    """Return ``interleaved_spans`` for the leftmost non-overlapping ``pattern`` matches; empty for null."""

    def to_spans(values: Column) -> Column:
        return F.when(
            F.size(values) > 0, interleaved_spans(F.split(text, pattern), values)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)
