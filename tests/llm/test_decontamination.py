"""Test the q-gram filter against brute-force alignment of each passage with the full text. Edits are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import decontamination, qgrams
from pricewright.llm.characters import code_points
from pricewright.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tests.llm.corpus import (
    assert_documents_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
BENCHMARK_ITEMS = {item_id: prose(f"item {item_id}", 45) for item_id in range(8)} | {
    8: prose("long item", 3000)
}


def benchmark(spark):
    edge_cases = [(20, None), (21, ""), (22, "One"), (0, BENCHMARK_ITEMS[0])]
    return create_df(
        spark,
        [
            dict(zip(BENCHMARK_SCHEMA.names, item))
            for item in [*BENCHMARK_ITEMS.items(), *edge_cases]
        ],
        BENCHMARK_SCHEMA,
    )


def apply_random_edits(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def min_edit_distance(passage, text):
    text_codes = code_points(text)
    positions = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for code_point in code_points(passage):
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_codes != code_point)),
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return dp_row.min()


def find_matching_passages(item, text, min_length, error_rate):
    """Map each offset to (length, edits) of the shortest passage within its edit budget, trying every length."""
    text_codes = code_points(text)
    item_codes = code_points(item)
    positions = np.arange(len(text) + 1)
    dp_rows = np.zeros((len(item), len(text) + 1), int)
    matches = {}
    for length in range(1, len(item) + 1):
        dp_rows = dp_rows[: len(item) - length + 1]
        mismatches = text_codes != item_codes[length - 1 :, None]
        dp_rows = np.hstack(
            [
                dp_rows[:, :1] + 1,
                np.minimum(dp_rows[:, 1:] + 1, dp_rows[:, :-1] + mismatches),
            ]
        )
        dp_rows = np.minimum.accumulate(dp_rows - positions, axis=1) + positions
        for offset, edits in enumerate(dp_rows.min(axis=1).tolist()):
            if (
                length >= min(min_length, len(item))
                and edits <= length * error_rate + 1e-9
            ):
                matches.setdefault(offset, (length, edits))
    return matches


def find_leaks_by_doc(spark, item, texts):
    docs = create_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    results = find_leaks(
        docs, create_df(spark, [{"item_id": 0, "text": item}], BENCHMARK_SCHEMA)
    ).collect()
    return {row.doc_id: row.leaks[0] for row in results if row.contaminated}


@pytest.fixture(scope="module")
def leaking():
    misspelt = "".join(
        "#" * (i % 25 == 9) or char for i, char in enumerate(BENCHMARK_ITEMS[2])
    ).replace("#", "q")
    quotes = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1].upper().replace(" ", " **\n"),
        misspelt,
        f"{BENCHMARK_ITEMS[3]} {prose(1)} {BENCHMARK_ITEMS[4]}",
    ]
    return [
        *(
            make_document(i, f"😀 {prose(i)}  {quote} {prose(-i)}")
            for i, quote in enumerate(quotes)
        ),
        make_document(4, BENCHMARK_ITEMS[5]),
        make_document(5, f"{prose('much', 60_000)} {BENCHMARK_ITEMS[6]}"),
        *[make_document(None, BENCHMARK_ITEMS[8][7000:7200])] * 2,
        make_document(9009, BENCHMARK_ITEMS[7]),
        make_document(11, BENCHMARK_ITEMS[0][:70]),
        make_document(12, BENCHMARK_ITEMS[0][70:130]),
    ]


@pytest.fixture(scope="module")
def clean():
    reversed_text = " ".join(reversed(BENCHMARK_ITEMS[0].split()))
    return [
        make_document(10, reversed_text),
        make_document(13, BENCHMARK_ITEMS[0][:50]),
        make_document(14, BENCHMARK_ITEMS[0][70:120]),
        *make_edge_case_documents(),
    ]


def test_detects_exact_fuzzy_and_partial_matches(spark, leaking, clean):
    results = find_leaks(
        with_conflicting_columns(create_df(spark, [*leaking, *clean])), benchmark(spark)
    ).collect()
    assert len(results) == len(leaking) + len(clean)
    assert all(row.contaminated == bool(row.leaks) for row in results)
    leaked_items = [
        (row.doc_id, [leak.item_id for leak in row.leaks])
        for row in results
        if row.contaminated
    ]
    expected = [
        (0, [0]),
        (1, [1]),
        (11, [0]),
        (12, [0]),
        (2, [2]),
        (3, [3, 4]),
        (4, [5]),
        (5, [6]),
        (9009, [7]),
        (None, [8]),
        (None, [8]),
    ]
    assert sorted(leaked_items, key=str) == expected
    leaks = {row.doc_id: row.leaks[0] for row in results if row.contaminated}
    assert leaking[0]["text"][leaks[0].start : leaks[0].end] == BENCHMARK_ITEMS[
        0
    ].rstrip(".")
    assert leaks[0].edits == leaks[1].edits == 0 < leaks[2].edits


def test_multi_block_benchmark_drops_same_documents(cluster_like, leaking, clean):
    docs = with_conflicting_columns(create_df(cluster_like, [*leaking, *clean]))
    assert_documents_preserved(
        drop_contaminated(docs, benchmark(cluster_like), LeakRule(block_chars=7500)),
        clean,
    )


def test_detects_quote_at_any_offset(spark):
    item = "".join(Random(0).choices("abcdefgh", k=260))
    quotes = [
        item[i : i + length]
        for length in (60, 80, 100, 120)
        for i in range(len(item) - length + 1)
    ]
    leaks = find_leaks_by_doc(
        spark, item, [f"{'x' * 20} {quote} {'y' * 20}" for quote in quotes]
    )
    assert {doc_id: leak.edits for doc_id, leak in leaks.items()} == dict.fromkeys(
        range(len(quotes)), 0
    )


def test_edit_budget_scales_with_quote_length(spark):
    item = "".join(Random(0).choices("abcdefgh", k=260))
    quotes = [item[:46] + "x" * edits + item[46 + edits : 100] for edits in (8, 9)]
    assert find_leaks_by_doc(spark, item, quotes) == {0: (0, 1, 8, 0, 100)}


def test_counts_each_passage_once_across_chunk_boundaries(spark):
    boundary = decontamination._CHUNK_CHARS
    item = "".join(Random(0).choices("abcdefgh", k=2 * boundary + 60))
    boundary_text = item[boundary - 90 : boundary + 90]
    quotes = [boundary_text[offset : offset + 60] for offset in range(20, 100)]
    leaks = find_leaks_by_doc(spark, item, [*quotes, item])
    assert leaks.pop(len(quotes)) == (0, len(item) - 59, 0, 0, len(item))
    counts = [
        len(find_matching_passages(boundary_text, quote, 60, 0.08)) for quote in quotes
    ]
    assert leaks == {
        doc_id: (0, count, 0, 0, 60) for doc_id, count in enumerate(counts)
    }


def test_empty_inputs_produce_no_leaks(spark, leaking):
    assert find_leaks(
        create_df(spark, leaking[:1]), create_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(0, False, [])]
    assert find_leaks(create_df(spark, []), benchmark(spark)).isEmpty()


def test_rejects_rule_that_allows_false_negatives():
    with pytest.raises(ValueError, match="smaller q"):
        LeakRule(error_rate=0.2)


@pytest.mark.parametrize(
    "alphabet, q, error_rate", [("ab", 4, 0.1), ("abcd", 3, 0.2), ("abcdefgh", 9, 0.08)]
)
def test_filter_finds_all_matches_within_edit_budget(
    monkeypatch, alphabet, q, error_rate
):
    for name, batch_size in {
        "_POSITIONS_AT_ONCE": 700,
        "_HITS_AT_ONCE": 2000,
        "_BANDS_AT_ONCE": 500,
    }.items():
        monkeypatch.setattr(qgrams, name, batch_size)
    rng = Random(q)
    passages = [
        "a" * 40,
        *("".join(rng.choices(alphabet, k=rng.randint(q, 100))) for _ in range(60)),
    ]
    index = qgrams.PassageIndex(passages, q, error_rate)
    budgets = index.budgets.tolist()
    text = "".join(
        apply_random_edits(passage, rng.randint(0, 2 * k + 2), rng, alphabet)
        for passage, k in zip(passages, budgets)
    )

    matches = {}
    for passage_id, edits, *_ in np.vstack(
        list(index.search(np.pad(code_points(text), index.margin)))
    ):
        matches[passage_id] = min(edits, matches.get(passage_id, edits))

    distances = [min_edit_distance(passage, text) for passage in passages]
    assert matches == {
        i: edits for i, edits in enumerate(distances) if edits <= budgets[i]
    }
    assert 20 < len(matches) < len(passages)


@pytest.mark.parametrize(
    "alphabet, q, error_rate", [("ab", 4, 0.1), ("abcd", 3, 0.2), ("abcdefgh", 9, 0.08)]
)
def test_filter_finds_passages_of_any_offset_and_length(
    monkeypatch, alphabet, q, error_rate
):
    for name in [
        "_POSITIONS_AT_ONCE",
        "_HITS_AT_ONCE",
        "_WINDOWS_AT_ONCE",
        "_BANDS_AT_ONCE",
    ]:
        monkeypatch.setattr(qgrams, name, 300)
    rng, leak_count = Random(q), 0
    for _ in range(40):
        item = "".join(rng.choices(alphabet, k=rng.randint(30, 220)))
        quote = item[rng.randint(0, max(len(item) - 60, 0)) :][: rng.randint(55, 160)]
        quote = apply_random_edits(
            quote, rng.randint(0, int(3 * len(quote) * error_rate)), rng, alphabet
        )
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 120))) + quote
        index = qgrams.PassageIndex(["z" * 150, item, "y" * 40], q, error_rate, 60)

        matches = {}
        for batch in index.search(np.pad(code_points(text), index.margin)):
            for _, edits, _, _, offset in batch.tolist():
                matches[offset] = min(edits, matches.get(offset, edits))

        expected = find_matching_passages(item, text, 60, error_rate)
        assert matches == {
            offset: edits
            for offset, (length, edits) in expected.items()
            if length < 120
        }
        # A longer passage is detected through a shorter match that it contains.
        for offset, (length, _) in expected.items():
            assert any(
                offset <= start and start + expected[start][0] <= offset + length
                for start in matches
            )
        leak_count += bool(matches)
    assert 10 < leak_count < 40
