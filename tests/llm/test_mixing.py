"""Test data mixing against a reference that iteratively redistributes the budget and fully sorts each source."""

from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from pricewright.llm import mixing
from pricewright.llm.expressions import word_count
from pricewright.llm.mixing import plan_mix, assign_cyclic_weights
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_native_plan,
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    tokenize,
)

BUDGETS = (0.1, 0.6, 1.5, 2.5)


def compute_reference_targets(rows, budget):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(tokenize(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return sizes, {**capped, **shares}
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 6 + ["Z", "a", "é", "\uffff", "😀", None]
    regular_docs = [
        make_document(i, prose(i, 3 + i % 40), source=sources[i % len(sources)])
        for i in range(3000)
    ]
    return [
        *regular_docs,
        make_document(5000, "", source="no words"),
        *make_edge_case_documents(),
    ]


def test_word_count_handles_whitespace_and_unicode(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("- \x0b\u00a0😀", repeat=length)
    ]
    docs = create_df(spark, [make_document(0, text) for text in [None, *texts]])
    counts = dict(docs.select("text", word_count(F.col("text"))).collect())
    assert counts == {text: len(tokenize(text)) for text in [None, *texts]}


def test_sampled_word_count_is_closest_to_target_per_source(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    docs = create_df(spark, rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), BUDGETS)
    source_by_doc = {
        (row["doc_id"], len(tokenize(row["text"]))): row["source"] for row in rows
    }
    shares_by_source = defaultdict(list)
    sizes_by_draw = defaultdict(Counter)
    for share in mix.shares().collect():
        assert share.copies == sorted(share.copies) and share.copies[-1] <= 2
        shares_by_source[source_by_doc[share.doc_id, share.size]].append(share)
    for row in mix.sizes.orderBy("draw").collect():
        sizes_by_draw[row.source.source][row.draw] += row.size

    assert sum(map(len, shares_by_source.values())) == len(rows)
    for budget_index, budget in enumerate(BUDGETS):
        sizes, targets = compute_reference_targets(rows, budget)
        for source, shares in shares_by_source.items():
            ((size, target),) = {
                (share.source_size, share.targets[budget_index]) for share in shares
            }
            assert (size, target) == (sizes[source], pytest.approx(targets[source]))
            sampled_words = sum(
                share.size * share.copies[budget_index] for share in shares
            )
            prefix_sums = accumulate(
                list(sizes_by_draw[source].values()) * 2, initial=0
            )
            assert abs(sampled_words - round(target)) == min(
                abs(words - round(target)) for words in prefix_sums
            )


def test_sample_is_independent_of_partitioning_and_row_order(
    spark, cluster_like, rows, capsys
):
    docs = with_conflicting_columns(create_df(cluster_like, rows))
    reordered_docs = create_df(spark, rows[::-1], partitions=7)
    mix, reordered_mix = (
        plan_mix(df, assign_cyclic_weights(df, (3, 1, 2)), [0.6])
        for df in (docs, reordered_docs)
    )
    sampled_df = mix.take(docs, 0.6)
    expected = [
        (row.doc_id, epoch + 1)
        for row in reordered_mix.shares().collect()
        for epoch in range(row.copies[0])
    ]
    assert Counter(
        map(tuple, sampled_df.select("doc_id", "epoch").collect())
    ) == Counter(expected)
    assert (
        sampled_df.columns == [*docs.columns, "epoch"]
        and list(sampled_df.select(CONFLICTING_COLUMNS).first()) == CONFLICTING_COLUMNS
    )
    assert_native_plan(sampled_df, capsys)


def test_excludes_source_without_weight(spark):
    docs = create_df(
        spark,
        [
            make_document(1, "a b", source="kept"),
            make_document(2, "c d", source="left out"),
        ],
    )
    mix = plan_mix(docs, spark.sql("SELECT 'kept' AS source, 1 AS weight"), [1.0])
    assert sorted(mix.take(docs, 1.0).select("doc_id", "epoch").collect()) == [
        (1, 1),
        (1, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1]), [1.5]).shares().isEmpty()
