"""Distinguish random tokens, such as keys, from long words, identifiers and paths.

Each test gives a z-score for how far a token deviates from uniform draws over its encoding's alphabet:
chi-squared on the symbol counts, chi-squared with the most common letters pooled against the rest,
a runs test on symbol classes, and serial correlation. The expected distance of a non-random token
grows with the square root of its length. The p-value is the probability that a non-random token
looks at least as random as the observed one, so short tokens can never be highly significant.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.expressions import let, count_matches

_TESTS = ("uniformity", "pooled", "runs", "serial")
_COMMON_LETTERS = "etaoinsrld"
_GRADES_PER_HALVING = 4
_BEST_GRADE = 255
# Chunks overlap by one symbol, so every adjacent pair falls in exactly one chunk.
_OVERLAPPING_CHUNK_PATTERN = "(?=(.{2,257})).{1,256}"


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into symbol ``classes``, with the minimum ``effect`` size of non-random tokens.

    The effect size is a token's distance from random, divided by the square root of its length.
    """

    name: str
    classes: tuple[str, ...]
    effect: float = 0.8

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)

    def constants(self) -> Column:
        class_probs = [len(symbols) / len(self.alphabet) for symbols in self.classes]
        p_same_pair, p_same_triple = (
            sum(prob**power for prob in class_probs) for power in (2, 3)
        )
        common_letters = (
            _COMMON_LETTERS if "a" in self.alphabet else _COMMON_LETTERS.upper()
        )
        fields = {
            "name": self.name,
            "alphabet": self.alphabet,
            "class_of": "".join(
                str(index) * len(symbols) for index, symbols in enumerate(self.classes)
            ),
            "two_alike": p_same_pair,
            "three_alike": p_same_triple,
            "common": "".join(
                letter for letter in common_letters if letter in self.alphabet
            ),
            "effect": self.effect,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


# Order matters: a token is assigned the first encoding whose alphabet contains all its symbols.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base26", (ascii_lowercase[:13], ascii_lowercase[13:]), effect=0.35),
    Encoding("base26", (ascii_uppercase[:13], ascii_uppercase[13:]), effect=0.35),
    Encoding("base32", (ascii_uppercase, "234567"), effect=0.75),
    Encoding("base36", (digits, ascii_lowercase), effect=0.75),
    Encoding("base36", (digits, ascii_uppercase), effect=0.75),
    Encoding("base52", (ascii_uppercase, ascii_lowercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
    Encoding("mixed", (ascii_uppercase, ascii_lowercase, digits + "+/-_")),
)


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of two or more symbols.

    Returns a struct of the ``encoding``, the z-scores ``uniformity``, ``pooled``, ``runs`` and ``serial``,
    the ``p_value``, and the ``stratum`` (encoding and length bucket).
    """
    candidates = [
        F.when(token.rlike(rf"^[{re.escape(enc.alphabet)}]*+\z"), enc.constants())
        for enc in ENCODINGS
    ]
    return let(
        F.coalesce(*candidates),
        lambda encoding: _run_tests_for_encoding(token, encoding),
    )


def compute_fdr_cutoffs(tokens: DataFrame, rate: float) -> dict[str, int]:
    """Return the p-value grade per stratum that controls the false discovery rate of ``token``s at ``rate``.

    Applies the Benjamini-Hochberg procedure to the distinct tokens. P-values are rounded up to fixed
    log-scale buckets (grades), so a bounded histogram replaces a sort. Stratifying prevents the many
    short words from masking the few long keys.
    """
    results = (
        tokens.select("token")
        .distinct()
        .select(run_randomness_tests(F.col("token")).alias("tests"))
    )
    histogram = results.groupBy(
        "tests.stratum", _p_value_grade(F.col("tests")).alias("grade")
    ).count()
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(F.desc("grade"))) / F.sum(
        "count"
    ).over(window)
    is_significant = (
        F.pow(F.lit(0.5), F.col("grade") / _GRADES_PER_HALVING)
        <= rate * cumulative_fraction
    )
    significant_grades = histogram.withColumn("holds", is_significant).where("holds")
    return dict(significant_grades.groupBy("stratum").agg(F.min("grade")).collect())


def is_random_token(token: Column, cutoffs: Mapping[str, int]) -> Column:
    """Return whether ``token`` is classified as random under the cutoffs from ``compute_fdr_cutoffs``."""
    cutoff_map = F.from_json(F.lit(json.dumps(cutoffs)), "map<string, int>")
    meets_cutoff = let(
        run_randomness_tests(token),
        lambda tests: _p_value_grade(tests)
        >= F.try_element_at(cutoff_map, tests["stratum"]),
    )
    return F.coalesce(meets_cutoff, F.lit(False))


def _p_value_grade(tests: Column) -> Column:
    return F.least(
        F.floor(-_GRADES_PER_HALVING * F.log2(tests["p_value"])), F.lit(_BEST_GRADE)
    )


def _run_tests_for_encoding(token: Column, encoding: Column) -> Column:
    length = F.length(token).cast("double")
    base = F.length(encoding["alphabet"]).cast("double")
    classes = F.call_function(
        "translate", token, encoding["alphabet"], encoding["class_of"]
    )
    z_scores = [
        _chi_squared_z_score(_chi_squared(token, encoding["alphabet"]), base),
        _pooled_z_score(token, encoding["common"], base),
        _runs_z_score(count_matches(classes, "0+|1+|2+") - 1, length, encoding),
        _serial_z_score(token, encoding["alphabet"]),
    ]
    # The mean of a noncentral chi distribution, whose standard deviation is at most 1.
    expected_distance = F.sqrt(F.pow(encoding["effect"], 2) * length + len(_TESTS) - 1)

    def build_result(observed: Column) -> Column:
        distance = reduce(F.hypot, (observed[test] for test in _TESTS))
        return (
            observed.withField("encoding", encoding["name"])
            .withField("p_value", _normal_cdf(distance - expected_distance))
            .withField(
                "stratum",
                F.concat_ws("/", encoding["name"], F.floor(2 * F.log2(length))),
            )
        )

    return let(
        F.struct(*(z_score.alias(test) for test, z_score in zip(_TESTS, z_scores))),
        build_result,
    )


def _chi_squared(token: Column, alphabet: Column) -> Column:
    length = F.octet_length(token)

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(length - F.octet_length(F.replace(token, symbol)), 2)

    return (
        F.aggregate(F.split(alphabet, ""), F.lit(0.0), add_squared_count)
        * F.length(alphabet)
        / length
        - length
    )


def _chi_squared_z_score(statistic: Column, base: Column) -> Column:
    """Convert chi-squared to a z-score using the cube-root approximation (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * (base - 1))
    return (F.cbrt(statistic / (base - 1)) - 1 + variance) / F.sqrt(variance)


def _pooled_z_score(token: Column, common_letters: Column, base: Column) -> Column:
    """Return the signed root of a two-cell chi-squared, which has adequate counts even for short tokens."""
    length = F.length(token)
    prob = F.length(common_letters) / base
    observed = length - F.length(
        F.call_function("translate", token, common_letters, F.lit(""))
    )
    return (observed - length * prob) / F.sqrt(length * prob * (1 - prob))


def _runs_z_score(transitions: Column, length: Column, encoding: Column) -> Column:
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair * p_pair
    )
    return (transitions - (length - 1) * (1 - p_pair)) / F.sqrt(variance)


def _serial_z_score(token: Column, alphabet: Column) -> Column:
    """Compute the serial correlation z-score in chunks, since a token can be an entire encoded file."""
    base = F.octet_length(alphabet)

    def sum_lagged_products(values: Column) -> Column:
        products = F.transform(
            values,
            lambda value, i: value * F.coalesce(F.get(values, i + 1), F.lit(0.0)),
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def add_chunk(acc: Column, chunk: Column) -> Column:
        centred = F.transform(
            F.split(chunk, ""),
            lambda symbol: F.instr(alphabet, symbol) - (base + 1) / 2,
        )
        return acc + let(centred, sum_lagged_products)

    product_sum = F.aggregate(
        F.regexp_extract_all(token, F.lit(_OVERLAPPING_CHUNK_PATTERN), 1),
        F.lit(0.0),
        add_chunk,
    )
    return product_sum / ((base * base - 1) / 12 * F.sqrt(F.length(token) - 1))


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015 (Page, 1977)."""
    return 1 / (1 + F.exp(-1.5976 * z_score - 0.070566 * F.pow(z_score, 3)))
