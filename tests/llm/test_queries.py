"""Test jobs on the sample tables using reference implementations and held-out accuracy."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from pricewright.llm import queries
from tests.llm.corpus import tokenize
from tests.llm.test_language_model import ReferenceModel, assert_scores
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_neighbours import (
    assert_ranked_exactly,
    brute_force_neighbours,
    compute_recall,
)
from tests.llm.test_secret_scan import find_reference_spans
from tests.llm.test_simhash import compute_reference_components


@pytest.fixture(scope="module")
def table(sample_folder):
    return lambda name: pq.read_table(f"{sample_folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def docs(table):
    return {row["doc_id"]: row for row in table("documents")}


@pytest.fixture
def run(spark, sample_folder):
    def run_job(job, schema_prefix, *args):
        result_df = job(spark, sample_folder, *args)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        return result_df.collect()

    return run_job


def test_simhash_groups(run, docs):
    actual = run(
        queries.simhash_groups, "doc_id bigint, fingerprint string, component_id bigint"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id, _ in compute_reference_components(
            list(docs.values())
        )
    ]
    assert sorted(actual) == sorted(expected)


def test_language_model_scores(run, docs):
    count_columns = "n_tokens bigint, n_known bigint, train_tokens bigint"
    actual = run(
        queries.language_model_scores,
        f"doc_id bigint, held_out boolean, {count_columns}, base_score double",
    )
    held_out_ids = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 7 == 2}
    reference_model = ReferenceModel(
        [row for doc_id, row in docs.items() if doc_id not in held_out_ids], 3
    )
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference_model.tokens}
    assert_scores(
        [(row.doc_id, *row[2:4], *row[5:]) for row in actual],
        docs.values(),
        reference_model,
    )


def test_url_verdicts(run, spark, sample_folder, table):
    blocklist_df = queries.read(spark, sample_folder, "pages").where("page_id % 4 = 0")
    actual = run(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
        blocklist_df,
    )
    verdicts = {rule.name: rule.verdict for rule in queries.SITE_RULES}
    assert len(actual) == len(table("pages")) and all(
        row.listed for row in actual if row.page_id % 4 == 0
    )
    assert all(
        row.verdict == verdicts.get(row.rule, "block" if row.listed else "allow")
        for row in actual
    )


def test_document_languages(run, docs):
    actual = run(
        queries.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    assert [row.held_out for row in sorted(actual)] == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in sorted(docs)
    ]
    correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in actual if row.held_out
    ]
    assert sum(correct) / len(correct) > 0.97


def test_pseudonymized_documents(run, docs):
    actual = run(queries.pseudonymized_documents, "doc_id bigint, text string")
    assert len(actual) == len(docs)
    assert all(
        (row.text != docs[row.doc_id]["text"]) == bool(row.n_pii) for row in actual
    )
    assert {span.kind for row in actual for span in row.pii} >= {
        "email",
        "phone",
        "ip",
        "card",
    }
    for row in actual:
        assert not {
            word for word in docs[row.doc_id]["text"].split() if "@" in word
        } & set(row.text.split())


def test_source_mix(run, docs):
    actual = run(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    (source_sizes, targets), sampled_tokens, max_doc_sizes = (
        compute_reference_targets(docs.values(), 1.5),
        Counter(),
        Counter(),
    )
    for row in actual:
        source = docs[row.doc_id]["source"]
        assert row[1:4] == (
            len(tokenize(docs[row.doc_id]["text"])),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_tokens[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    assert len(actual) == len(docs)
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in source_sizes
    )


def test_quality_ratings(run, docs, table):
    keep_by_id = {
        row.doc_id: row.keep for row in run(queries.quality_ratings, "doc_id bigint")
    }
    correct = [
        keep_by_id[label["doc_id"]] == bool(label["quality"])
        for label in table("labels")
    ]
    assert keep_by_id.keys() == docs.keys() and sum(correct) / len(correct) > 0.98


def test_benchmark_leaks(run, docs, table):
    actual = run(queries.benchmark_leaks, "doc_id bigint, contaminated boolean")
    benchmark_texts = [item["text"].casefold() for item in table("benchmark")]
    expected_ids = {
        doc_id
        for doc_id, row in docs.items()
        if any(map(row["text"].casefold().count, benchmark_texts))
    }
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    assert (
        len(actual) == len(docs)
        and expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


def test_secret_findings(run, docs):
    count_columns = "n_assign bigint, n_access bigint, n_hex bigint"
    actual = run(
        queries.secret_findings,
        f"doc_id bigint, {count_columns}, base_sha256 string, spans string",
    )
    assert len(actual) == len(docs) and any(row.spans for row in actual)
    for row in actual:
        spans = find_reference_spans(docs[row.doc_id]["text"])
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans == serialized_spans


def test_similar_embeddings(run, table):
    actual = run(
        queries.similar_embeddings,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    embeddings = [(row["vec_id"], row["embedding"]) for row in table("embeddings")]
    assert compute_recall(actual, brute_force_neighbours(embeddings, 50, 5)) >= 0.9
    assert_ranked_exactly(actual, embeddings, 5)
