"""Test the sharded trie against a dictionary-based reference model."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import ngrams
from pricewright.llm.array_files import mmap_arrays, write_arrays
from pricewright.llm.elias_fano import EliasFano
from pricewright.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from pricewright.llm.trie import QUANTIZATION_STEPS
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    tokenize,
)

END = None


class ReferenceModel:
    def __init__(self, rows, order):
        self.order, self.counts = order, Counter()
        for row in rows:
            tokens = [END, *tokenize(row["text"]), END]
            self.counts.update(
                gram
                for n in range(1, order + 1)
                for gram in zip(*(tokens[i:] for i in range(n)))
            )
            self.counts[(END,)] -= 1
        self.successors = Counter(gram[:-1] for gram in self.counts)
        self.tokens = sum(
            count for gram, count in self.counts.items() if len(gram) == 1
        )
        count_of_counts = Counter(
            (len(gram), count) for gram, count in self.counts.items()
        )
        self.discounts = {
            n: (count_of_counts[n, 1] + 1)
            / (count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 3)
            for n in range(2, order + 1)
        }

    def base(self, token):
        return (self.counts[(token,)] + 1) / (self.tokens + self.successors[()] + 1)

    def probability(self, history, token, quantize):
        prob = self.base(token)
        for n in range(2, len(history) + 2):
            context = tuple(history[1 - n :])
            discount = self.discounts[n]
            if self.successors[context]:
                count = self.counts[(*context, token)]
                total = self.counts[context]
                prob *= quantize(discount * self.successors[context] / total)
                prob += quantize((count - discount) / total) if count else 0
        return prob

    def scores(
        self,
        text,
        quantize=lambda prob: 10
        ** (round(QUANTIZATION_STEPS * log10(prob)) / QUANTIZATION_STEPS),
    ):
        tokens = [END, *tokenize(text), END]
        histories = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return (
            len(tokens) - 1,
            sum(self.counts[(token,)] > 0 for token in tokens[1:]),
            sum(log10(self.base(token)) for token in tokens[1:]),
            sum(
                log10(self.probability(history, token, quantize))
                for history, token in zip(histories, tokens[1:])
            ),
        )


def assert_scores(actual, rows, reference):
    def sort_scores(entries):
        normalized = [(str(doc_id), *metrics) for doc_id, *metrics in entries]
        return sorted(normalized, key=lambda entry: (*entry[:2], round(entry[4], 3)))

    actual, expected = sort_scores(actual), sort_scores(
        (row["doc_id"], *reference.scores(row["text"])) for row in rows
    )
    assert [entry[:3] for entry in actual] == [entry[:3] for entry in expected]
    assert [entry[3:] for entry in actual] == [
        pytest.approx(entry[3:], rel=1e-9) for entry in expected
    ]


def make_skewed_documents(start_id, count):
    """Return documents in which one bigram makes up a third of the words, so its contexts span many shards."""
    texts = (
        " ".join(f"{word} of the" for word in prose(seed, 10).split())
        for seed in range(start_id, start_id + count)
    )
    return [
        make_document(start_id + i, f"{text} {prose(-start_id - i, 30)}")
        for i, text in enumerate(texts)
    ]


def test_trains_on_and_scores_edge_case_documents(spark):
    training_rows = [*make_skewed_documents(0, 30), *make_edge_case_documents()]
    rows = [*training_rows, *make_skewed_documents(100, 10)]
    model = train_language_model(
        with_conflicting_columns(create_df(spark, training_rows)), shard_windows=20_000
    )
    reference = ReferenceModel(training_rows, 3)
    assert (model.tokens, model.types) == (reference.tokens, reference.successors[()])
    assert_scores(
        score_documents(
            with_conflicting_columns(create_df(spark, rows)), model
        ).collect(),
        rows,
        reference,
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_small_shards_and_chunks_do_not_change_scores(cluster_like, tmp_path, order):
    training_rows = make_skewed_documents(0, 60)
    rows = make_skewed_documents(40, 40)
    train_language_model(
        create_df(cluster_like, training_rows),
        order,
        f"{tmp_path}/model",
        90,
        chunk_bytes=2000,
    )
    model = LanguageModel.load(f"{tmp_path}/model")
    assert (
        Counter(model.borders()[0].tolist()).most_common(1)[0][1] > 3
    ), "one context spans several shards"
    scores = score_documents(
        create_df(cluster_like, rows), model, chunk_bytes=1500
    ).collect()
    assert_scores(scores, rows, ReferenceModel(training_rows, order))
    with pytest.raises(ValueError, match="new folder"):
        train_language_model(
            create_df(cluster_like, training_rows), order, f"{tmp_path}/model"
        )


def drop_first_map_outputs(spark):
    """Unregister the first map output of each shuffle to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    shuffles = spark_env.mapOutputTracker().shuffleStatuses().valuesIterator()
    num_dropped = 0
    server_id = spark_env.blockManager().shuffleServerId()
    while shuffles.hasNext():
        if outputs_before := (shuffle := shuffles.next()).numAvailableMapOutputs():
            shuffle.removeMapOutput(0, server_id)
            num_dropped += outputs_before - shuffle.numAvailableMapOutputs()
    return num_dropped


def test_recomputed_chunks_are_consistent_with_remaining_shuffle_output(cluster_like):
    training_rows = make_skewed_documents(0, 60)
    rows = make_skewed_documents(40, 40)
    model = train_language_model(
        create_df(cluster_like, training_rows), shard_windows=500
    )
    scores_df = score_documents(create_df(cluster_like, rows), model, chunk_bytes=1500)
    scores_df.collect()
    assert drop_first_map_outputs(cluster_like) >= 2
    assert_scores(scores_df.collect(), rows, ReferenceModel(training_rows, 3))


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = train_language_model(create_df(spark, []))
    assert score_documents(
        create_df(spark, [make_document(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(create_df(spark, []), model).isEmpty()


def test_smoothed_model_sums_to_one_and_outperforms_unigram_baseline():
    reference = ReferenceModel(make_skewed_documents(0, 200), 3)
    vocabulary = [
        "never seen",
        *(gram[0] for gram in reference.counts if len(gram) == 1),
    ]
    for history in (["of", "the"], [END], ["never seen", "of"]):
        assert sum(
            reference.probability(history, token, float) for token in vocabulary
        ) == pytest.approx(1)
    held_out = [row["text"] for row in make_skewed_documents(500, 20)]
    *_, unigram_score, quantized_score = np.sum(
        [reference.scores(text) for text in held_out], axis=0
    )
    assert quantized_score > unigram_score
    assert quantized_score == pytest.approx(
        sum(reference.scores(text, float)[3] for text in held_out), rel=0.005
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 40) | st.integers(0, 2**63 - 1), max_size=60)] * 2)
def test_elias_fano_round_trip_and_successor_lookup(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        [*queries, *values], np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence.decoded().tolist() == values.tolist()
    assert (
        sequence.successors(queries).tolist()
        == np.searchsorted(values, queries).tolist()
    )


def test_encoded_sequence_is_compact_and_memory_mapped(tmp_path):
    values = np.sort(np.random.default_rng(1).integers(100_000 << 10, size=100_000))
    write_arrays(f"file:{tmp_path}/level.arrow", {"values": EliasFano.encode(values)})
    mapped = mmap_arrays(f"{tmp_path}/level.arrow")["values"]
    assert 8 * mapped.nbytes / len(values) < 12.1 and not mapped.flags.writeable
    assert np.array_equal(EliasFano(mapped).decoded(), values)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 5, 2**20 - 1, 2**20, 2**40, 2**63 - 1])] * 5),
        min_size=1,
    )
)
def test_distinct_windows_are_sorted_and_round_trip_through_packing(input_windows):
    windows, positions = ngrams.distinct(np.array(input_windows).T)
    assert list(map(tuple, windows.T.tolist())) == sorted(set(input_windows))
    unpacked, (unpacked_positions,) = ngrams.unpack_windows(
        ngrams.pack_windows(windows, positions), 5
    )
    assert list(map(tuple, unpacked.T[unpacked_positions].tolist())) == input_windows
