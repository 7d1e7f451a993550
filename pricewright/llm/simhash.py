"""Group and deduplicate near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewright.llm.batches import map_texts, text_as_bytes
from pricewright.llm.documents import (
    DOC_KEY,
    key_columns,
    join_findings,
    exclude_documents,
)
from pricewright.llm.pigeonhole import BITS, find_near_pairs
from pricewright.operators.components import find_connected_components, with_components
from pricewright.operators.joins import lookup, never_broadcast, salted_lookup
from pricewright.sources.scratch import materialize

_SEED = 42
_CHUNK_BYTES = 1 << 16
_CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % _CHUNK_BYTES)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (signed) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    labelled with its smallest id. Fingerprints are deduplicated first, so exact copies add no pairs.

    A text shorter than a shingle is treated as a single shingle. A text that is null or has no words
    gets fingerprint zero and is linked as usual. A component whose ids are all null has a null id.
    Sharing an id alone does not link rows, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "id.doc_id", "fingerprint", F.col("first.id.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each of the ``near_duplicate_groups``."""
    is_first = (F.col("first.id") == F.col("id")) & (
        F.col("first.text_hash") == F.col("text_hash")
    )
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, is_first.alias("is_first"))
        .count()
    )
    duplicates = materialize(key_counts.where("NOT is_first OR count > 1"), "surplus")
    unique_docs = exclude_documents(docs, duplicates)
    repeated_canonical = duplicates.where("is_first")
    if repeated_canonical.isEmpty():
        return unique_docs
    copies = join_findings(docs, repeated_canonical).where("is_first")
    return unique_docs.union(
        copies.groupBy(DOC_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the strict bitwise majority of the XXH64 hashes of ASCII-lowercased shingles."""
    shifted = (
        islice(words, offset, None)
        for offset, words in enumerate(tee(_words(text), shingle_words))
    )
    hashes = _hash_shingles(map(b" ".join, zip(*shifted)))
    if not len(hashes):
        hashes = _hash_shingles(filter(None, [b" ".join(_words(text))]))
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_BYTES):
        bits = np.unpackbits(hashes[start : start + _CHUNK_BYTES].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )


def _hash_shingles(shingles: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and fingerprint, with its group's canonical document key in ``first``."""

    def compute_fingerprints(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "fingerprint": pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
        }

    doc_fingerprints = map_texts(
        docs.select(*key_columns(), text_as_bytes()),
        compute_fingerprints,
        "fingerprint long",
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    canonical_key = F.min(
        F.struct(F.isnull("id.doc_id").alias("unnamed"), *DOC_KEY)
    ).alias("first")
    vertices = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(canonical_key),
        "distinct-fingerprints",
    )

    # One bit group per two units of distance keeps the groups wide, so buckets stay small in a large corpus.
    components = find_connected_components(
        find_near_pairs(vertices, max_distance, groups=max_distance // 2 + 1)
    )
    with_roots = with_components(vertices, "fingerprint", components, "root")
    # Avoid broadcasting: these tables have about one row per document and are several times larger in memory than on disk.
    canonical_by_root = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    canonical_by_fingerprint = lookup(
        with_roots.drop("first"), never_broadcast(canonical_by_root), ["root"]
    )
    return salted_lookup(
        doc_fingerprints,
        never_broadcast(canonical_by_fingerprint.drop("root")),
        ["fingerprint"],
    )
