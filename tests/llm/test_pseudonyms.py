"""Test that pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

import re
from collections import Counter
from datetime import datetime
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from pricewright.llm.feistel import permute
from pricewright.llm.pii_formats import FORMATS, MISTYPED_CARD
from pricewright.llm.pseudonyms import pseudonymize, reidentify
from tests.llm.corpus import (
    assert_documents_preserved,
    assert_native_plan,
    make_document,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

KEY = "made-up key"

# Each entry holds a PII type and the formatting variants of a single value.
PII_SAMPLES = [
    ("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
    ("card", ["378282246310005", "3782 822463 10005"]),
    ("phone", ["+1 (415) 555-0100", "415-555-0100", "(415) 555-0100", "+14155550100"]),
    ("phone", ["+44 20 7946 0958", "+442079460958", "+44 (20) 7946-0958"]),
    ("ssn", ["219-09-9999"]),
    ("ip", ["192.0.2.17"]),
    ("iban", ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]),
    ("email", ["zoë.doe+7@mail.example.com", "ZOË.DOE+7@mail.example.com"]),
    (
        "date",
        ["1984-03-05", "05.03.1984", "03/05/1984", "March 5, 1984", "5 March 1984"],
    ),
]
DATE_LAYOUTS = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
NON_PII_SAMPLES = """2023-02-30 0001-01-01 13/13/2020 256.1.1.1 1.2.3.4.5 666-12-3456 219-00-9999 378282246310006
    3.1415926535897932 x4111111111111111 GB83WEST12345698765432 version 2.0 +12 a@b May 32, 1999
    4111111111111112"""


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


def iban_remainder(text):
    compact = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


VALIDATORS = {
    "card": passes_luhn,
    "phone": lambda text: text.startswith(("+1 ", "+44 ")),
    "ssn": lambda text: not re.search("^(000|666|9)|-00-|-0000", text),
    "ip": ip_address,
    "iban": lambda text: iban_remainder(text) == 1,
    "email": lambda text: re.fullmatch(
        r"[a-z]{2}[à-þ]\.[a-z]{3}\+\d@mail\.example\.com", text
    ),
    "date": datetime.fromisoformat,
}


@pytest.fixture(scope="module")
def rows():
    all_variants = [variant for _, variants in PII_SAMPLES for variant in variants]
    single_value_docs = [
        make_document(i, f"😀 See {variant}, then.")
        for i, variant in enumerate(all_variants)
    ]
    many_ips_text = "; ".join(f"10.0.{i // 256}.{i % 256}" for i in range(3000))
    multi_value_docs = [
        make_document(100, " or ".join(all_variants)),
        make_document(101, NON_PII_SAMPLES),
        make_document(102, many_ips_text),
    ]
    return [
        *single_value_docs,
        *multi_value_docs,
        make_document(103, "2024-02-29T10:00:00"),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def result(spark, rows, tmp_path_factory):
    output_path = str(tmp_path_factory.mktemp("pseudonyms") / "documents")
    pseudonymize(with_conflicting_columns(create_df(spark, rows)), KEY).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path)


def test_format_variants_map_to_same_valid_pseudonym(result):
    docs = iter(result.where("doc_id BETWEEN 0 AND 99").orderBy("doc_id").collect())
    for kind, variants in PII_SAMPLES:
        pseudonyms = []
        for variant, row in zip(variants, docs):
            ((detected_kind, start, end),) = row.pii
            assert (detected_kind, row.text[:start], row.text[end:]) == (
                kind,
                "😀 See ",
                ", then.",
            )
            assert row.n_chars == len(row.text) and row.text[start:end] != variant
            if kind not in ("ip", "date"):
                assert re.sub(r"\w", "_", row.text[start:end]) == re.sub(
                    r"\w", "_", variant
                )
            pseudonyms.append(row.text[start:end])
        assert VALIDATORS[kind](pseudonyms[0])
        if kind == "date":
            assert len(set(map(datetime.strptime, pseudonyms, DATE_LAYOUTS))) == 1
        else:
            assert (
                len(
                    {
                        value.lower() if kind == "email" else digits(value)[-10:]
                        for value in pseudonyms
                    }
                )
                == 1
            )


def test_pii_lookalikes_and_clean_texts_are_unchanged(result, rows):
    clean_docs = [
        row for row in rows if row["doc_id"] == 101
    ] + make_edge_case_documents()
    assert_documents_preserved(result.where(F.size("pii") == 0).drop("pii"), clean_docs)


def test_replaces_all_pii_values_in_document(result):
    kind_counts = {
        row.doc_id: Counter(span.kind for span in row.pii) for row in result.collect()
    }
    assert kind_counts[100] == Counter(
        kind for kind, variants in PII_SAMPLES for _ in variants
    )
    assert kind_counts[102] == {"ip": 3000} and kind_counts[103] == {"date": 1}


def test_reidentify_restores_text_only_with_correct_key(result, rows):
    assert_documents_preserved(reidentify(result, KEY).drop("pii"), rows)
    assert (
        reidentify(result.where("doc_id = 0"), "another key").first().text
        != rows[0]["text"]
    )


def test_mistyped_card_is_replaced_when_enabled_and_still_fails_luhn(spark):
    docs = create_df(spark, [make_document(1, "4111111111111112")])
    row = pseudonymize(docs, KEY, [*FORMATS, MISTYPED_CARD]).first()
    assert row.pii == [("mistyped_card", 0, 16)]
    assert row.text != "4111111111111112" and not passes_luhn(row.text)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, result, capsys):
    assert pseudonymize(create_df(spark, []), KEY).isEmpty()
    assert_native_plan(pseudonymize(result, KEY), capsys)


def test_feistel_network_permutes_entire_domain(spark):
    domain_df = spark.range(7 * 10 * 3).selectExpr(
        "array(int(id % 7), int(id % 10), int(id % 3)) AS digits"
    )
    permuted = permute(F.col("digits"), F.lit([7, 10, 3]), F.lit("tweak"), KEY)
    pairs = domain_df.select("digits", permuted).collect()
    assert sorted(old for old, _ in pairs) == sorted(new for _, new in pairs)
    assert sum(old == new for old, new in pairs) < 8
