"""A distributed, unpruned n-gram language model for corpora of any size.

The trie is range-partitioned into *shards* with roughly equal window counts, so even a single hot
context is split across shards. Each shard is stored as two files, and a task loads at most one shard
at a time. Scoring shuffles the windows to the shards instead of broadcasting the model. Windows are
pre-aggregated and compressed for each *chunk* of texts before the shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.llm import ngrams
from pricewright.llm.array_files import mmap_arrays, write_arrays
from pricewright.llm.batches import (
    Batches,
    map_batches,
    rebatch_by_bytes,
    text_as_string,
)
from pricewright.llm.ngrams import (
    FIRST_WORD_CODE,
    PAD,
    SHORT_CODE_LIMIT,
    Vocabulary,
    TokenizedTexts,
)
from pricewright.llm.trie import (
    Trie,
    Weights,
    decode_backoff_weights,
    decode_counts,
    encode_counts,
    decode_discounted_probs,
)
from pricewright.operators.ordered import prepare_ordered_rows, running_sum
from pricewright.sources.files import Files, PrivateFolder
from pricewright.sources.scratch import materialize, new_scratch_path

MAX_SHARDS = 1 << 18
"""Limits the data collected to the driver: one boundary and a few statistics per shard."""

_SAMPLES_PER_SHARD = 256
_MESSAGE_SCHEMA = pa.schema(
    {"to": pa.int64(), "sender": pa.int64(), "parcel": pa.binary()}
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
_BOUNDARY_NODE_TYPE = pa.struct(
    {
        "prefix": pa.list_(pa.int64()),
        "node": pa.int64(),
        "occurrences": pa.int64(),
        "successors": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "tokens": pa.int64(),
        "frequencies": pa.list_(pa.list_(pa.int64())),
        "border_nodes": pa.list_(_BOUNDARY_NODE_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """An ``order``-gram model stored in ``folder``, trained on ``tokens`` tokens (``types`` distinct)."""

    folder: str
    order: int
    tokens: int = 0
    types: int = 0

    @classmethod
    def load(cls, folder: str) -> LanguageModel:
        return cls(folder, *mmap_arrays(f"{folder}/model.arrow")["figures"].tolist())

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(**mmap_arrays(self.file("vocabulary")))

    def borders(self) -> np.ndarray:
        return mmap_arrays(self.file("borders"))["windows"].reshape(self.order, -1)

    def trie(self, shard: int) -> Trie:
        return Trie(mmap_arrays(self.file(f"trie-{shard}")), self.order)

    def weights(self, shard: int) -> Weights:
        return Weights(mmap_arrays(self.file(f"weights-{shard}")), self.order)

    def file(self, name: str) -> str:
        return f"{self.folder}/{name}.arrow"


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_windows: int = 1 << 20,
    chunk_bytes: int = 6 << 20,
) -> LanguageModel:
    """Count all n-grams of ``text`` up to ``order``, and store their smoothed probabilities.

    Each text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. A null
    or empty text therefore has one token. Rows are not deduplicated. Words are identified by a
    63-bit hash. Smoothing uses interpolated absolute discounting over an add-one unigram model, with
    one extra type for out-of-vocabulary words. With an empty corpus, every token has probability 1.

    ``folder`` must not exist yet and must be accessible to Arrow on all executors; it defaults to a
    scratch path. A task needs about 150 bytes for each of the ``shard_windows``, or for each token in
    ``chunk_bytes`` of text or in the longest text. Neither setting affects the scores.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    fs = Files(spark, folder)
    if order < 2 or fs.exists(folder):
        raise ValueError("a model needs an order of 2 or more, and a new folder")
    model = LanguageModel(fs.qualified(folder), order)
    texts = docs.select(text_as_string())
    write_arrays(model.file("vocabulary"), vars(_build_vocabulary(texts, chunk_bytes)))
    write_arrays(
        model.file("borders"),
        {
            "windows": _sample_shard_boundaries(
                texts, model, shard_windows, chunk_bytes
            ).ravel()
        },
    )

    counts_folder = PrivateFolder(spark, model.folder)
    try:
        summaries = _count_shards(texts, model, counts_folder.path, chunk_bytes)
        num_types = _smooth_shards(spark, model, counts_folder.path, summaries)
    finally:
        counts_folder.remove()
    num_tokens = sum(summary.tokens for summary in summaries)
    write_arrays(
        model.file("model"), {"figures": np.array([order, num_tokens, num_types])}
    )
    return LanguageModel.load(model.folder)


def score_documents(
    docs: DataFrame, model: LanguageModel, chunk_bytes: int = 6 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under the
    add-one unigram model. ``n_known`` counts the tokens seen in training. A null text is treated as
    empty, so only its end-of-text token is scored. Empty input returns no rows.
    """

    def build_requests(batches: Batches) -> Batches:
        vocabulary = model.vocabulary()
        boundaries = model.borders()
        for batch_index, batch in enumerate(rebatch_by_bytes(batches, chunk_bytes)):
            chunk_id = ~(TaskContext.get().partitionId() << 32 | batch_index)
            tokenized = TokenizedTexts.of(batch["text"])
            windows, inverse = ngrams.distinct(
                vocabulary.windows(tokenized, model.order)
            )
            payloads = {
                shard: ngrams.pack_windows(windows[:, span])
                for shard, span in ngrams.cut(windows, boundaries)
            }
            ids = batch["doc_id"].fill_null(0).to_numpy()
            has_id = np.asarray(batch["doc_id"].is_valid())
            payloads[chunk_id] = ngrams.pack_arrays(
                ids.view(np.uint64), has_id, tokenized.per_text + 1, inverse
            )
            yield _build_message_batch(chunk_id, payloads)

    def handle_requests(requests: pa.Table) -> pa.Table:
        shard = requests["to"][0].as_py()
        if shard < 0:
            return _MESSAGE_SCHEMA.empty_table()
        responses = _lookup_weights(model, shard, requests["parcel"].to_pylist())
        return pa.table(
            _build_message_batch(
                shard, dict(zip(requests["sender"].to_pylist(), responses))
            )
        )

    def compute_scores(metadata: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return _SCORE_SCHEMA.empty_table()
        return _score_chunk(
            model,
            metadata["parcel"][0].as_py(),
            responses.sort_by("sender")["parcel"].to_pylist(),
        )

    # Sort so that a retried task produces the same chunks.
    texts = docs.select(
        F.col("doc_id").cast("long"), text_as_string()
    ).sortWithinPartitions("doc_id", "text")
    # Each chunk also emits the metadata for decoding its responses, keyed by its negative ID. Both downstream
    # steps reuse this shuffle unfiltered; a filter would create two shuffles and scan the texts twice.
    messages = map_batches(
        texts, build_requests, from_arrow_schema(_MESSAGE_SCHEMA)
    ).repartition("to")
    responses = messages.groupBy("to").applyInArrow(
        handle_requests, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return (
        messages.groupBy("to")
        .cogroup(responses.groupBy("to"))
        .applyInArrow(compute_scores, from_arrow_schema(_SCORE_SCHEMA))
    )


def _build_vocabulary(texts: DataFrame, chunk_bytes: int) -> Vocabulary:
    """Assign short codes to the most frequent words. This saves space without affecting accuracy."""

    def count_repeated_words(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, chunk_bytes):
            tokenized = TokenizedTexts.of(batch["text"])
            counts = np.bincount(tokenized.which)
            yield pa.record_batch(
                {"hash": tokenized.hashes[counts > 1], "n": counts[counts > 1]}
            )

    counts = (
        map_batches(texts, count_repeated_words, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts.withColumn("tier", F.floor(8 * F.log2("n"))), "words")
    tiers = sorted(counts.groupBy("tier").count().collect(), reverse=True)
    totals = np.cumsum([size for _, size in tiers])
    excluded_tiers = [
        tier
        for (tier, _), total in zip(tiers, totals)
        if total > SHORT_CODE_LIMIT - FIRST_WORD_CODE
    ]
    top_words = (
        counts.where(F.col("tier") > max(excluded_tiers, default=0))
        .drop("tier")
        .toArrow()
    )
    hashes = top_words.sort_by([("n", "descending"), ("hash", "ascending")])[
        "hash"
    ].to_numpy()
    ranks = np.argsort(hashes)
    return Vocabulary(hashes[ranks], (FIRST_WORD_CODE + ranks).astype(np.int32))


def _sample_shard_boundaries(
    texts: DataFrame, model: LanguageModel, shard_windows: int, chunk_bytes: int
) -> np.ndarray:
    """Return the lower-bound window of every shard except the first, using quantiles of a sample."""
    sample_size = min(_SAMPLES_PER_SHARD, shard_windows)

    def sample_windows(batches: Batches) -> Batches:
        vocabulary = model.vocabulary()
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in rebatch_by_bytes(batches, chunk_bytes):
            windows = vocabulary.windows(
                TokenizedTexts.of(batch["text"]), model.order
            ).T
            indices = rng.integers(
                len(windows),
                size=rng.binomial(len(windows), sample_size / shard_windows),
            )
            yield pa.record_batch(
                {"window": pa.array(windows[indices].tolist(), pa.list_(pa.int64()))}
            )

    sample = materialize(
        map_batches(texts, sample_windows, "window array<long>")
        .groupBy("window")
        .count(),
        "sample",
    )
    ranked = (
        prepare_ordered_rows(sample, [], ["window"])
        .scan(through=running_sum(F.col("count")))
        .rows
    )
    boundaries = ranked.where(
        f"through > count AND through div {sample_size} > (through - count) div {sample_size}"
    )
    if boundaries.count() >= MAX_SHARDS:
        raise ValueError(
            f"the corpus needs more than {MAX_SHARDS} shards; raise shard_windows"
        )
    windows = sorted(window for (window,) in boundaries.select("window").collect())
    return np.array(windows, np.int64).reshape(-1, model.order).T


def _count_shards(
    texts: DataFrame, model: LanguageModel, counts_folder: str, chunk_bytes: int
) -> list[Row]:
    """Write each shard's trie and n-gram counts, and return one summary per shard."""

    def count_windows(batches: Batches) -> Batches:
        vocabulary = model.vocabulary()
        boundaries = model.borders()
        for batch in rebatch_by_bytes(batches, chunk_bytes):
            windows, inverse = ngrams.distinct(
                vocabulary.windows(TokenizedTexts.of(batch["text"]), model.order)
            )
            counts, shard_spans = np.bincount(inverse), ngrams.cut(windows, boundaries)
            yield _build_message_batch(
                0,
                {
                    shard: ngrams.pack_windows(windows[:, span], counts[span])
                    for shard, span in shard_spans
                },
            )

    def merge_and_write(messages: pa.Table) -> pa.Table:
        shard = messages["to"][0].as_py()
        windows, counts = _merge_window_counts(
            model, shard, messages["parcel"].to_pylist()
        )
        summary = _write_counted_shard(model, counts_folder, shard, windows, counts)
        return pa.Table.from_pylist([summary], _SUMMARY_SCHEMA)

    messages = map_batches(texts, count_windows, from_arrow_schema(_MESSAGE_SCHEMA))
    summary_rdd = (
        messages.groupBy("to")
        .applyInArrow(merge_and_write, from_arrow_schema(_SUMMARY_SCHEMA))
        .rdd
    )
    summaries = summary_rdd.collect()
    # The shuffle files are as large as the model and would otherwise stay on disk until garbage collection.
    summary_rdd.cleanShuffleDependencies()
    empty_windows = np.zeros((model.order, 0), np.int64)
    return summaries or [
        Row(
            **_write_counted_shard(
                model, counts_folder, 0, empty_windows, empty_windows[0]
            )
        )
    ]


def _merge_window_counts(
    model: LanguageModel, shard: int, payloads: Iterable[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts into a shard's distinct windows and their total counts.

    An unseen window just below the upper boundary can share a context with it that only occurs in
    the next shard. The boundary's contexts are therefore added to this shard with a count of zero.
    """
    contexts = model.borders()[:-1, shard : shard + 1]
    boundary = np.pad(
        np.pad(contexts, [(0, 1), (0, 0)], constant_values=PAD), [(0, 1), (0, 0)]
    )
    partials = np.hstack(
        [
            boundary,
            *(
                np.vstack(ngrams.unpack_windows(payload, model.order))
                for payload in payloads
            ),
        ]
    )
    windows, inverse = ngrams.distinct(partials[:-1])
    return windows, np.bincount(inverse, partials[-1]).astype(np.int64)


def _write_counted_shard(
    model: LanguageModel,
    counts_folder: str,
    shard: int,
    windows: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Write a shard's trie and counts, and return its summary.

    The summary lists the boundary prefixes, the only nodes that can also appear in other shards. For
    the remaining nodes, ``frequencies`` gives the number per level that occur once, twice or more often.
    """
    arrays, counts = Trie.encode(windows, counts)
    write_arrays(model.file(f"trie-{shard}"), arrays)
    write_arrays(f"{counts_folder}/{shard}.arrow", encode_counts(counts))

    trie = Trie(arrays, model.order)
    boundary_nodes = {}
    for boundary in model.borders()[:-1, max(shard - 1, 0) : shard + 1].T:
        for level, (_, nodes) in enumerate(trie.walk(boundary[:, None])):
            if (node := nodes[0]) >= 0:
                stats = (
                    node,
                    counts[level][node],
                    trie.successor_counts(level, nodes)[0],
                )
                boundary_nodes[level, node] = (
                    boundary[: level + 1].tolist(),
                    *map(int, stats),
                )
    interior_counts = [
        np.delete(c, [n for depth, n in boundary_nodes if depth == level])
        for level, c in enumerate(counts)
    ]
    return {
        "shard": shard,
        "tokens": int(counts[0].sum()),
        "frequencies": [
            np.bincount(np.minimum(c, 3) - 1, minlength=3).tolist()
            for c in interior_counts
        ],
        "border_nodes": list(boundary_nodes.values()),
    }


def _smooth_shards(
    spark: SparkSession, model: LanguageModel, counts_folder: str, summaries: list[Row]
) -> int:
    """Write each shard's weights using corpus-wide statistics, and return the distinct token count."""
    occurrences = Counter()
    successors = Counter()
    locations_by_prefix = defaultdict(list)
    for summary in summaries:
        for node in summary.border_nodes:
            prefix = tuple(node.prefix)
            occurrences[prefix] += node.occurrences
            successors[prefix] += node.successors
            locations_by_prefix[prefix].append((summary.shard, node.node))
    frequencies = np.sum([summary.frequencies for summary in summaries], axis=0)
    for prefix, locations in locations_by_prefix.items():
        # Avoid double counting: every shard with this node counted it as a successor of its context.
        successors[prefix[:-1]] -= len(locations) - 1
        frequencies[len(prefix) - 1, min(occurrences[prefix], 3) - 1] += 1
    boundary_totals = defaultdict(dict)
    for prefix, locations in locations_by_prefix.items():
        for shard, node in locations:
            boundary_totals[shard][len(prefix) - 1, node] = (
                occurrences[prefix],
                successors[prefix],
            )
    # Standard discount estimate n1 / (n1 + 2 * n2), with 1 added to both counts to keep it in (0, 1).
    discounts = [
        (n1 + 1) / (n1 + 1 + 2 * (n2 + 1)) for n1, n2, _ in frequencies[1:].tolist()
    ]
    totals_bc = spark.sparkContext.broadcast(boundary_totals)

    def write_weights(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts = decode_counts(mmap_arrays(f"{counts_folder}/{shard}.arrow"))
                weights = Weights.encode(
                    model.trie(shard), counts, discounts, totals_bc.value[shard]
                )
                write_arrays(model.file(f"weights-{shard}"), weights)
            yield batch

    map_batches(spark.range(len(summaries)), write_weights, "id long").write.format(
        "noop"
    ).mode("append").save()
    totals_bc.destroy()
    return int(frequencies[0].sum())


def _lookup_weights(
    model: LanguageModel, shard: int, payloads: Sequence[bytes]
) -> Iterable[bytes]:
    """Yield one response per payload with, for each level, a new-prefix mask and the prefix weights."""
    trie = model.trie(shard)
    weights = model.weights(shard)
    for payload in payloads:
        arrays = []
        for level, (is_new, nodes) in enumerate(
            trie.walk(ngrams.unpack_windows(payload, model.order)[0])
        ):
            arrays += [is_new, *weights.of(level, nodes)]
        yield ngrams.pack_arrays(*arrays)


def _score_chunk(
    model: LanguageModel, metadata: bytes, responses: Sequence[bytes]
) -> pa.Table:
    """Score a chunk's documents. Each window predicts its second token, with earlier windows as context."""
    ids, has_id, lengths, inverse = ngrams.unpack(metadata)
    columns = map(np.concatenate, zip(*map(ngrams.unpack, responses)))
    for level, (is_new, weights, backoffs) in enumerate(zip(columns, columns, columns)):
        prefix_ids = (np.cumsum(is_new) - 1)[inverse]
        if level == 0:
            counts = weights[np.roll(prefix_ids, -1)]
            unigram_probs = probs = (counts + 1) / (model.tokens + model.types + 1)
        else:
            probs += decode_discounted_probs(weights)[np.roll(prefix_ids, level - 1)]
        if level < model.order - 1:
            probs = probs * decode_backoff_weights(backoffs)[np.roll(prefix_ids, level)]

    starts = np.cumsum(lengths) - lengths
    sums = [
        np.add.reduceat(terms, starts)
        for terms in (np.sign(counts), np.log10(unigram_probs), np.log10(probs))
    ]
    return pa.table(
        [pa.array(ids, mask=has_id == 0), lengths, *sums], schema=_SCORE_SCHEMA
    )


def _build_message_batch(sender: int, payloads: dict[int, bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(payloads), [sender] * len(payloads), list(payloads.values())],
        schema=_MESSAGE_SCHEMA,
    )
