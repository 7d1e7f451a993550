"""Test each pipeline stage on a synthetic corpus with low-quality text, duplicates, leaks and a credential."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    prose,
    tokenize,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tests.llm.test_quality import LABELS_SCHEMA, junk

BENCHMARK_ITEM = prose("benchmark item", 40)


def write_corpus(folder, docs=(), labels=(), benchmark_items=(), extra_columns=()):
    """Write the input tables as Parquet, adding each of ``extra_columns`` to documents with its name as the value."""
    docs = [row | dict(zip(extra_columns, extra_columns)) for row in docs]
    docs_schema = pa.schema(
        [*DOCUMENTS_SCHEMA, *(pa.field(name, pa.string()) for name in extra_columns)]
    )
    tables = {
        "documents": (docs, docs_schema),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark_items, BENCHMARK_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def is_stored(rows):
    return Path(urlparse(rows.inputFiles()[0]).path).exists()


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, monkeypatch):
    clean_docs = [
        make_document(i, prose(i), source=f"source {i % 4}") for i in range(200)
    ]
    injected_docs = [
        *(make_document(300 + i, junk(i), source=f"source {i % 4}") for i in range(40)),
        make_document(400, prose(1).replace(" ", "  ")),
        make_document(401, prose("original", 5000)),
        make_document(402, prose("original", 5000) + " Again."),
        make_document(500, f"{prose(500)} {BENCHMARK_ITEM}"),
        make_document(600, f"{prose(600)} password = made-up-value {prose(601)}"),
    ]
    labels = [
        {"doc_id": i, "quality": int(i < 300)}
        for i in [*range(0, 200, 2), *range(300, 340, 2)]
    ]
    edge_cases = [
        row
        for row in make_edge_case_documents()
        if row["doc_id"] not in (9004, 9005, 9006, 9007)
    ]
    extra_columns = [*CONFLICTING_COLUMNS, "dotted.name", "epoch"]
    folder = write_corpus(
        tmp_path,
        [*clean_docs, *injected_docs, *edge_cases],
        labels,
        [{"item_id": 1, "text": BENCHMARK_ITEM}],
        extra_columns,
    )

    input_dfs, input_rows = [], []

    def spy_on(stage):
        def record_input_and_run(session, docs, tables):
            assert not any(
                map(is_stored, input_dfs[1:])
            ), "what earlier stages read has been released"
            input_dfs.append(docs)
            input_rows.append(docs.collect())
            return stage(session, docs, tables)

        return record_input_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    mixed_rows = corpus_pipeline.run(spark, folder).collect()

    assert all(docs.dtypes == input_dfs[0].dtypes for docs in input_dfs)
    assert list(map(is_stored, input_dfs)) == [True, False, False, False, False]
    assert {row[len(DOCUMENTS_SCHEMA) :] for rows in input_rows for row in rows} == {
        tuple(extra_columns)
    }
    id_counts = [Counter(row.doc_id for row in rows) for rows in input_rows]
    removed_ids = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert removed_ids == [
        Counter([*range(300, 340), 9001, 9002, 9003, None]),
        {400: 1, 402: 1, 9008: 2},
        {500: 1},
        {},
    ]
    ((doc_id, text, _, _, n_chars, *_),) = set(input_rows[4]) - set(input_rows[3])
    assert (doc_id, text, n_chars) == (
        600,
        f"{prose(600)} <SECRET> {prose(601)}",
        len(text),
    )
    assert {row[:-1] for row in mixed_rows} <= {row[:-1] for row in input_rows[4]}
    assert {row.epoch for row in mixed_rows} == {1, 2}
    words_before, words_after = (
        sum(len(tokenize(row.text)) for row in rows)
        for rows in (input_rows[4], mixed_rows)
    )
    assert 1.4 < words_after / words_before < 1.6


def test_empty_inputs_produce_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [*DOCUMENTS_SCHEMA.names, "epoch"]
