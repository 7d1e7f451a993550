"""Small synthetic corpora for tests. All prose is generated from random syllables."""

import re
from collections import Counter
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch en ung ein ich keit ber ge zu pf ä ü ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ый".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row id text_hash count fingerprint score spans found gaps draw cuts copies unwanted
    _salt _route""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed, words=120, lang="en"):
    rng, sentences = Random(f"{seed}/{lang}"), []
    while words > 0:
        length = min(words, rng.randint(4, 14))
        sentence_words = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
            for _ in range(length)
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + "." + rng.choice("   \n")
        )
        words -= length
    return "".join(sentences).strip()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_document(doc_id, text, lang="en", source="web"):
    return dict(
        zip(
            DOCUMENTS_SCHEMA.names,
            [doc_id, text, lang, source, None if text is None else len(text)],
        )
    )


def make_edge_case_documents():
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\x0b\x0c\r "),
        make_document(9004, "One"),
        make_document(9005, "two\u00a0WORDS \x1c É😀\x00"),
        make_document(9006, prose("long", 70_000)),
        make_document(9007, "y" * 150_000),
        *[make_document(9008, prose("repeated"))] * 3,
        make_document(9009, prose("one text")),
        make_document(9009, prose("another text")),
        make_document(None, prose("no id")),
        make_document(-(2**63), prose("no labels"), None, None),
        make_document(None, None, None, None),
    ]


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def assert_documents_preserved(result_df, expected):
    """Assert that ``result_df`` holds exactly the ``expected`` documents, with conflicting columns unchanged."""
    extra_columns = [*CONFLICTING_COLUMNS, "dotted.name"]
    assert result_df.columns == [*DOCUMENTS_SCHEMA.names, *extra_columns]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row.values(), *extra_columns) for row in expected
    )


def assert_native_plan(df, capsys):
    df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
