"""Test secret scanning against reference regexes and statistics. All credentials are fake."""

import re
from collections import Counter
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm.randomness import (
    run_randomness_tests,
    compute_fdr_cutoffs,
    is_random_token,
)
from pricewright.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    assert_documents_preserved,
    assert_native_plan,
    make_document,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
BASE62 = digits + ascii_letters
ACCESS = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2

SECRET_PATTERN_SAMPLES = [
    f"😀 TOKEN = \"{HEX}\" and é Api_Key: 'abcdef' and apikey=abcde",
    f"x{ACCESS} {ACCESS[:-1]} AKIA{ACCESS} {ACCESS.lower()}",
    f"{HEX[:23]} {HEX[:24]}g{HEX} {HEX.upper()}",
    "token=token:abcdefg secret=secret=abcdef passwd\t=abcdef ſecret=abcdef toKen=abcdef",
    f'"password" :  "======" secret:{ACCESS} {HEX}apikey={HEX}',
    " ".join(f"token={number:024x}" for number in range(4000)),
]

NON_SECRET_SAMPLES = """internationalization AbstractSingletonProxyFactoryBean getElementsByTagNameNamespace
    test_a_failed_run_raises_its_error usr/local/lib/python3/site-packages MAXIMUM_NUMBER_OF_CONNECTIONS
    Donaudampfschifffahrtsgesellschaft 2024-annual-report-final-v2 ABCDEFGHIJKLMNOPQRSTUVWXYZ234567
    0000000000000000000001 XXXXXXXXXXXXXXXXXXXXXXXX ------------------------ convertUtf8ToBase64String
    A1b2C3d4E5f6G7h8I9j0K1l2M3n4 Win32NativeMethodsWrapper2""".split()


def find_reference_spans(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_tokens(alphabet, length, count):
    rng = Random(f"{alphabet}{length}")
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def tokens(spark, values):
    return create_df(
        spark, [{"token": value} for value in values], pa.schema({"token": pa.string()})
    )


def test_known_patterns_match_reference_regexes(spark, capsys):
    rows = [
        *(
            make_document(doc_id, text)
            for doc_id, text in enumerate(SECRET_PATTERN_SAMPLES)
        ),
        *make_edge_case_documents(),
    ]
    findings_df = scan_secrets(with_conflicting_columns(create_df(spark, rows)))
    spans = Counter(
        (row.doc_id, *map(tuple, row.spans)) for row in findings_df.collect()
    )
    assert spans == Counter(
        (row["doc_id"], *find_reference_spans(row["text"])) for row in rows
    )
    assert_native_plan(findings_df, capsys)


def test_flags_random_tokens_and_ignores_non_secrets(spark):
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        ascii_uppercase + "234567",
        digits + "ABCDEF",
    ]
    secrets = [
        secret
        for alphabet in alphabets
        for secret in make_random_tokens(alphabet, 40, 40)
    ]
    values = [*secrets, *make_random_tokens(BASE62, 50_000, 1), *NON_SECRET_SAMPLES]
    findings = scan_secrets(
        create_df(
            spark,
            [
                make_document(doc_id, f"é {value}.")
                for doc_id, value in enumerate(values)
            ],
        )
    ).collect()
    flagged = {values[row.doc_id]: row.spans for row in findings if row.spans}
    assert all(
        spans == [("random", 2, 2 + len(value))] for value, spans in flagged.items()
    )
    assert not flagged.keys() & set(NON_SECRET_SAMPLES) and len(flagged) > 0.93 * len(
        secrets
    )
    assert values[len(secrets)] in flagged


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    (key,) = make_random_tokens(BASE62, 48, 1)
    cases = {
        f'é😀 token = "{HEX}" then {key}.': 'é😀 <SECRET>" then <SECRET>.',
        f"{ACCESS}": "<SECRET>",
        f"secret={key} {HEX}": "<SECRET> <SECRET>",
    }
    input_rows, expected = (
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
        for texts in (cases, cases.values())
    )
    redacted_df = redact_secrets(
        with_conflicting_columns(
            create_df(spark, [*input_rows, *make_edge_case_documents()])
        )
    )
    assert_documents_preserved(redacted_df, [*expected, *make_edge_case_documents()])


def test_redaction_preserves_text_between_secrets_in_long_documents(spark):
    rng, symbols = Random(1), "é😀. \n"
    gaps = [f" {''.join(rng.choices(symbols, k=i % 600))} " for i in range(6000)]
    doc_segments = [
        gaps,
        ["", " " * (256 - 2 * len(HEX)), ""],
        [" " * 256, " " * (256 - len(HEX))],
    ]
    input_rows, expected = (
        [make_document(0, separator.join(segments)) for segments in doc_segments]
        for separator in (HEX, "<SECRET>")
    )
    assert_documents_preserved(
        redact_secrets(with_conflicting_columns(create_df(spark, input_rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(create_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "alphabet, encoding", [(BASE62, "base62"), (digits + "abcdef", "hex")]
)
def test_statistics_are_standardized_for_random_tokens(spark, alphabet, encoding):
    stats_df = tokens(spark, make_random_tokens(alphabet, 64, 1000)).select(
        run_randomness_tests(F.col("token")).alias("tests")
    )
    rows = stats_df.select("tests.*").collect()
    z_scores = np.array(
        [(row.uniformity, row.pooled, row.runs, row.serial) for row in rows]
    )
    assert {row.encoding for row in rows} == {encoding}
    assert (
        np.abs(z_scores.mean(axis=0)).max() < 0.12
        and np.abs(z_scores.std(axis=0) - 1).max() < 0.1
    )


def test_runs_and_serial_correlation_count_each_adjacent_pair_once(spark):
    alphabet = digits + "abcdef"
    lengths = [2, 255, 256, 257, 258, 512, 513, 5000]
    values = [
        value for length in lengths for value in make_random_tokens(alphabet, length, 3)
    ]
    p_same_pair, p_same_triple = (
        (10 / 16) ** power + (6 / 16) ** power for power in (2, 3)
    )
    for token, stats in (
        tokens(spark, values)
        .select("token", run_randomness_tests(F.col("token")))
        .collect()
    ):
        symbols = np.array([alphabet.index(symbol) for symbol in token])
        n_pairs = len(token) - 1
        lag_product_sum = (symbols[1:] - 7.5) @ (symbols[:-1] - 7.5)
        assert stats.serial == pytest.approx(
            lag_product_sum / (np.var(range(16)) * n_pairs**0.5)
        )
        n_transitions = np.count_nonzero(np.diff(symbols < 10))
        variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
            p_same_triple - p_same_pair * p_same_pair
        )
        assert stats.runs == pytest.approx(
            (n_transitions - n_pairs * (1 - p_same_pair)) / variance**0.5
        )


def test_discoveries_match_benjamini_hochberg_reference(spark):
    rng = Random(1)
    parts = "Get Set User Name File Path Index Value Table Row 2 64".split()
    identifiers = {"".join(rng.choices(parts, k=12))[:20] + "X1" for _ in range(600)}
    secrets = set(make_random_tokens(BASE62, 22, 150))
    tokens_df = tokens(spark, [*identifiers, *secrets, *[min(identifiers)] * 500])
    cutoffs = compute_fdr_cutoffs(tokens_df, 0.05)
    classified_df = tokens_df.distinct().select(
        "token",
        run_randomness_tests(F.col("token")),
        is_random_token(F.col("token"), cutoffs),
    )
    stratum_results = [
        (stats.p_value, token, is_random)
        for token, stats, is_random in classified_df.collect()
        if stats.stratum == "base62/8"
    ]

    ranked = sorted(
        (2 ** (np.ceil(4 * np.log2(p_value)) / 4), token)
        for p_value, token, _ in stratum_results
    )
    cutoff_rank = max(
        rank
        for rank, (p_value, _) in enumerate(ranked, 1)
        if p_value <= 0.05 * rank / len(ranked)
    )
    discovered = {token for _, token, is_random in stratum_results if is_random}
    assert discovered == {token for _, token in ranked[:cutoff_rank]}
    assert len(discovered - secrets) <= 0.05 * len(discovered)
