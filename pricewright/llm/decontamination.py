"""Detect benchmark contamination in documents using exact and approximate passage matching."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    Batches,
    append_columns,
    schema_without_text,
    map_batches,
    map_texts,
    rebatch_by_bytes,
    text_as_string,
)
from pricewright.llm.characters import SPACE, folded
from pricewright.llm.documents import (
    DOC_KEY,
    key_columns,
    join_findings,
    exclude_documents,
)
from pricewright.llm.qgrams import PassageIndex
from pricewright.operators.joins import union_all
from pricewright.sources.book import create_empty_df
from pricewright.sources.scratch import materialize

_MATCHES_SCHEMA = (
    "item_id long, piece int, passages long, edits long, start long, end long"
)
_CHUNK_CHARS = 2000


@dataclass(frozen=True)
class LeakRule:
    """When a document quotes a benchmark item.

    Texts are compared in lower case, with one space for every run of anything but letters and digits.
    A *passage* is any stretch of an item with ``passage_chars`` or more, wherever it starts, or the whole
    of a shorter item. An item has leaked if any passage occurs with at most ``error_rate`` edits per
    character, and with few enough to leave one ``q``-gram whole. An item below ``min_chars`` could occur
    by chance, and proves nothing.

    The corpus is read once for every ``block_chars`` characters of items, whose index is broadcast.
    """

    passage_chars: int = 60
    error_rate: float = 0.08
    q: int = 9
    min_chars: int = 30
    block_chars: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in this order"
            )
        sizes = range(self.passage_chars, 2 * self.passage_chars)
        if not all(
            0 <= int(size * self.error_rate + 1e-9) < size // self.q for size in sizes
        ):
            raise ValueError(
                "at this error rate a passage may keep no q-gram; choose a smaller q"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and ``leaks``, sorted by item.

    ``benchmark`` has ``item_id`` and ``text``. Each leak contains the ``item_id``, the number of matched
    ``passages``, their minimum ``edits``, and the ``start`` and exclusive ``end`` of the span covering
    each passage's best match, as code point offsets into the document. The span can extend past a
    partial quote by the few characters that the allowed edits permit. The shortest passage at each offset
    is counted; passages of at least twice ``passage_chars`` are counted via the shorter ones they contain.

    Null and empty texts never match. Duplicate items count once, and items sharing an id are treated as
    one. With an empty benchmark no document is contaminated, and empty input produces empty output.
    """
    item_matches_df = (
        _find_matches(docs, benchmark, rule)
        .distinct()
        .groupBy(*DOC_KEY, "item_id")
        .agg(
            F.sum("passages").alias("passages"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    leak = F.struct("item_id", "passages", "edits", "start", "end")
    leaks_df = item_matches_df.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
    return join_findings(docs, leaks_df).select(
        "id.doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag as contaminated."""
    return exclude_documents(docs, _find_matches(docs, benchmark, rule))


def _find_matches(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return match statistics for each matching pair of document and benchmark item chunk."""

    def chunk_texts(texts: list[str]) -> dict[str, pa.Array]:
        return {
            "pieces": pa.array(
                [_chunk_item(text, rule) for text in texts], pa.list_(pa.string())
            )
        }

    items_df = benchmark.select(F.col("item_id").cast("long"), text_as_string())
    chunks_df = map_texts(items_df, chunk_texts, "pieces array<string>")
    chunks_df = chunks_df.select(
        "item_id", F.posexplode("pieces").alias("piece", "text")
    )
    chunks_df = materialize(chunks_df.distinct(), "pieces")

    texts_df = docs.select(*key_columns(), text_as_string())
    match_dfs = [
        create_empty_df(
            docs.sparkSession, schema_without_text(texts_df, _MATCHES_SCHEMA)
        )
    ]
    num_blocks = math.ceil(
        (chunks_df.agg(F.sum(F.length("text"))).first()[0] or 0) / rule.block_chars
    )
    for i in range(num_blocks):
        block = chunks_df.where(
            F.pmod(F.xxhash64(*chunks_df.columns), F.lit(num_blocks)) == i
        ).toArrow()
        if block.num_rows:
            match_dfs.append(
                _search_block(texts_df, block.combine_chunks().to_batches()[0], rule)
            )
    return union_all(match_dfs)


def _search_block(df: DataFrame, block: pa.RecordBatch, rule: LeakRule) -> DataFrame:
    index = PassageIndex(
        block["text"].to_pylist(), rule.q, rule.error_rate, rule.passage_chars
    )
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        (index, block.drop_columns("text"))
    )

    def search_batches(batches: Batches) -> Batches:
        index, chunk_keys = broadcast_index.value
        for batch in rebatch_by_bytes(batches):
            doc_indices, chunk_indices, *stats = _match_texts(
                batch["text"].to_pylist(), index
            ).T.copy()
            chunk_cols = {
                name: chunk_keys[name].take(chunk_indices)
                for name in chunk_keys.column_names
            }
            keys = batch.drop_columns("text").take(doc_indices)
            yield append_columns(
                keys,
                {
                    **chunk_cols,
                    **dict(zip(["passages", "edits", "start", "end"], stats)),
                },
            )

    try:
        return materialize(
            map_batches(df, search_batches, schema_without_text(df, _MATCHES_SCHEMA)),
            "matches",
        )
    finally:
        broadcast_index.destroy()


def _match_texts(texts: list[str], index: PassageIndex) -> np.ndarray:
    """Return one (document, chunk, passages, edits, start, end) row per matching document-chunk pair."""
    padding = np.zeros(index.margin, np.uint32)
    parts = [padding]
    for text in texts:
        codes, keep_mask = _normalise_text(text)
        parts += [codes[keep_mask], padding]
    doc_starts = np.cumsum([len(part) for part in parts])[:-1:2]

    buffer = [np.zeros((0, 6), np.int64)]
    num_added = 0
    for matches in index.search(np.concatenate(parts)):
        chunk_indices, edits, start, end, offset = matches.T
        rows = np.column_stack(
            [
                np.searchsorted(doc_starts, end) - 1,
                chunk_indices,
                offset,
                edits,
                start,
                end,
            ]
        )
        # A passage that starts in the overlap is counted in the next chunk.
        buffer.append(rows[offset < _CHUNK_CHARS])
        num_added += len(buffer[-1])
        if num_added > len(buffer[0]):
            buffer = [_best_match_per_passage(buffer)]
            num_added = 0
    best = _best_match_per_passage(buffer)

    run_starts = _find_run_starts(best[:, :2])
    minima = np.minimum.reduceat(best[:, 3:5], run_starts)
    ends = np.maximum.reduceat(best[:, 5], run_starts)
    result = np.column_stack(
        [best[run_starts, :2], np.diff(run_starts, append=len(best)), minima, ends]
    )
    for doc_idx in np.unique(result[:, 0]):
        mask = result[:, 0] == doc_idx
        offset_map = np.flatnonzero(_normalise_text(texts[doc_idx])[1])
        result[mask, 4:] = offset_map.take(
            result[mask, 4:] - doc_starts[doc_idx] - [0, 1], mode="clip"
        ) + [0, 1]
    return result


def _best_match_per_passage(matches: list[np.ndarray]) -> np.ndarray:
    """Deduplicate rows on (document, chunk, offset), keeping the smallest (edits, start, end)."""
    rows = np.vstack(matches)
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[_find_run_starts(rows[:, :3])]


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))


def _normalise_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points and a mask that drops leading and repeated spaces."""
    codes = folded(text, keep_digits=True)
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return codes, keep_mask


def _chunk_item(item: str, rule: LeakRule) -> list[str]:
    """Split an item into chunks that fit a block, overlapping so each searched passage fits in one chunk."""
    codes, keep_mask = _normalise_text(item)
    text = codes[keep_mask].tobytes().decode("utf-32-le").rstrip()
    if len(text) < rule.min_chars:
        return []
    last_start = max(len(text) - rule.passage_chars, 0)
    chunk_size = _CHUNK_CHARS + 2 * rule.passage_chars
    return [
        text[start : start + chunk_size]
        for start in range(0, last_start + 1, _CHUNK_CHARS)
    ]
