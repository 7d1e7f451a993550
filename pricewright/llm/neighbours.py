"""Cosine nearest-neighbour search: multiprobe LSH candidate generation followed by exact reranking.

Buckets are grouped into *cells* with a bounded row count. Each query is routed to the cells containing
its buckets, and each cell returns its top candidates. Input columns are ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    Batches,
    append_columns,
    map_batches,
    occurrences,
    add_package_to_worker_path,
)
from pricewright.llm.multiprobe import HashFamily
from pricewright.operators.joins import lookup, salted_lookup, union_all
from pricewright.sources.scratch import materialize

CELL_ROWS = 8192

# Estimated probabilities of missing a neighbour, tried in order until measured recall meets the target.
_MISSES = (0.05, 0.005)
_VECTOR_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, and their ``recall`` against brute force on a sample of the queries."""

    neighbours: DataFrame
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.9,
    tables: int = 8,
    sample_queries: int = 128,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> SearchResult:
    """Find each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is cosine similarity in double precision, with ties broken by the smaller id. Up to
    ``sample_queries`` queries are also searched by brute force to estimate neighbour distances, which
    determine the bucket width and probe count. If ``recall_lower_bound`` is below ``min_recall``, the
    search probes more buckets and eventually falls back to exact search. A query with fewer than ``k``
    candidates also uses exact search, which returns all eligible vectors if fewer than ``k`` exist.

    Queries never match their own id and are only compared with vectors of the same dimension. Rows
    with a null id, and vectors that are null, zero or contain a null or non-finite element, are ignored.
    Matches are deduplicated by id, keeping the best score. If either input is empty, so is the result.
    """
    rows = materialize(_limit_duplicate_vectors(vectors, k), "vectors")
    valid_queries = materialize(_filter_valid_vectors(queries), "queries")
    sample = materialize(
        valid_queries.orderBy(F.xxhash64("vec_id"), "embedding").limit(sample_queries),
        "sample",
    )
    ground_truth = materialize(_brute_force_search(rows, sample, k, cell_rows), "truth")

    cosine = _estimate_neighbour_cosine(ground_truth)
    count = rows.count()
    family = HashFamily.fitted(
        count, _estimate_median_distance(sample, cosine), tables, seed
    )
    num_cells = max(math.ceil(count / cell_rows), 1)
    index = _build_index(rows, family, num_cells)
    for miss_probability in _MISSES:
        probes = materialize(
            _build_probes(valid_queries, family, num_cells, cosine, miss_probability),
            "probes",
        )
        neighbours = materialize(_rerank(index, probes, k, cell_rows), "neighbours")
        neighbours = _fill_incomplete_results(
            neighbours, rows, valid_queries, k, cell_rows
        )
        recalls = _recall_by_query(neighbours, ground_truth)
        if recall_lower_bound(recalls, valid_queries.count()) >= min_recall:
            return SearchResult(neighbours, float(recalls.mean()))
    return SearchResult(_brute_force_search(rows, valid_queries, k, cell_rows), 1.0)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Compute the exact result that ``nearest_neighbours`` approximates, using blockwise brute force."""
    rows = materialize(_limit_duplicate_vectors(vectors, k), "vectors")
    return _brute_force_search(
        rows, materialize(_filter_valid_vectors(queries), "queries"), k, cell_rows
    )


def recall_lower_bound(recalls: np.ndarray, num_queries: int) -> float:
    """Estimate a lower bound on overall recall: the mean of the sampled ``recalls`` minus two standard errors."""
    unsampled_fraction = 1 - len(recalls) / max(num_queries, len(recalls))
    return float(
        recalls.mean()
        - 2 * recalls.std() * math.sqrt(unsampled_fraction / max(len(recalls) - 1, 1))
    )


def _recall_by_query(neighbours: DataFrame, ground_truth: DataFrame) -> np.ndarray:
    """Return the recall of each query in ``ground_truth``, or ``[1.0]`` if it is empty."""
    hits = dict(
        neighbours.join(ground_truth, ["query_id", "vec_id"], "left_semi")
        .groupBy("query_id")
        .count()
        .collect()
    )
    expected_counts = sorted(ground_truth.groupBy("query_id").count().collect())
    return np.array(
        [hits.get(query_id, 0) / count for query_id, count in expected_counts] or [1.0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return (
        vectors.where(is_valid)
        .select(F.col("vec_id").cast("long"), "embedding")
        .distinct()
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding: duplicates tie, and one may be the query's own id."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        _filter_valid_vectors(vectors)
        .withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )


def _estimate_neighbour_cosine(ground_truth: DataFrame) -> float:
    """Return the 10th percentile of the cosine similarity between each query and its farthest neighbour."""
    min_scores = [
        score for _, score in ground_truth.groupBy("query_id").min("score").collect()
    ]
    return float(np.clip(np.quantile(min_scores or [0.0], 0.1), 0.0, 1 - 1e-9))


def _estimate_median_distance(sample: DataFrame, neighbour_cosine: float) -> float:
    """Estimate the median pairwise distance in the sample, bounded below by the neighbour distance."""
    cosines = [
        (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        for _, unit_vectors in _batch_by_dimension(
            sample.toArrow().combine_chunks().to_batches()
        )
    ]
    return math.sqrt(
        2
        - 2
        * min(
            np.median(np.concatenate([[neighbour_cosine], *cosines])), neighbour_cosine
        )
    )


def _build_index(rows: DataFrame, family: HashFamily, num_cells: int) -> DataFrame:
    """Return one row per vector and hash table, with its ``bucket`` and ``cell``."""

    def assign_buckets(batches: Batches) -> Batches:
        for batch, unit_vectors in _batch_by_dimension(batches):
            yield append_columns(
                batch, {"buckets": pa.array(list(family.buckets(unit_vectors)))}
            )

    schema = rows.withColumn("buckets", F.lit(None).cast("array<long>")).schema
    entries = materialize(map_batches(rows, assign_buckets, schema), "index")
    entries = entries.select(
        "vec_id", "embedding", F.posexplode("buckets").alias("table", "bucket")
    )
    cell_id = F.col("table").cast("long") * num_cells + F.pmod(
        "bucket", F.lit(num_cells)
    )
    return entries.withColumn("cell", cell_id).drop("table")


def _build_probes(
    queries: DataFrame,
    family: HashFamily,
    num_cells: int,
    cosine: float,
    miss_probability: float,
) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``buckets`` to probe in that cell."""

    def generate_probes(batches: Batches) -> Batches:
        for batch, unit_vectors in _batch_by_dimension(batches):
            for row_idx, unit_vector in enumerate(unit_vectors):
                tables, buckets = family.probes(unit_vector, cosine, miss_probability)
                cell_ids = tables * num_cells + buckets % num_cells
                sort_indices = np.argsort(cell_ids, kind="stable")
                probed_cells, offsets = np.unique(
                    cell_ids[sort_indices], return_index=True
                )
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(sort_indices)), buckets[sort_indices]
                )
                yield append_columns(
                    batch.take(np.full(len(probed_cells), row_idx)),
                    {"cell": probed_cells, "buckets": bucket_lists},
                )

    probe_columns = {
        "cell": F.lit(None).cast("long"),
        "buckets": F.lit(None).cast("array<long>"),
    }
    return map_batches(
        queries, generate_probes, queries.withColumns(probe_columns).schema
    )


def _brute_force_search(
    rows: DataFrame, queries: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    zero = F.lit(0).cast("long")
    index = rows.withColumns({"bucket": zero, "cell": zero})
    return _rerank(
        index,
        queries.withColumns({"cell": zero, "buckets": F.array(zero)}),
        k,
        cell_rows,
    )


def _fill_incomplete_results(
    neighbours: DataFrame, rows: DataFrame, queries: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Fall back to exact search for queries with fewer than ``k`` results in ``neighbours``."""
    complete_ids = neighbours.where(F.col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        lookup(queries, complete_ids.toDF("vec_id"), ["vec_id"], "left_anti"), "short"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    complete_results = neighbours.join(complete_ids, "query_id", "left_semi")
    return materialize(
        complete_results.union(
            _brute_force_search(rows, incomplete_queries, k, cell_rows)
        ),
        "neighbours",
    )


def _rerank(index: DataFrame, probes: DataFrame, k: int, cell_rows: int) -> DataFrame:
    """Return the ``k`` nearest vectors in each query's probed buckets.

    Oversized cells are split into tiles by partitioning vectors on ``slice`` and queries on ``lane``.
    """
    join_keys = ["length", "cell"]
    tile_keys = ["length", "cell", "slice", "lane"]
    index, probes = (
        df.withColumn("length", F.size("embedding")) for df in (index, probes)
    )
    combined = union_all(
        [
            index.select(*join_keys, F.lit(1).alias("slice")),
            probes.select(*join_keys, F.lit(1).alias("lane")),
        ]
    )
    count_exprs = [
        F.ceil(F.count(name) / (2 * cell_rows)).alias(f"{name}s")
        for name in ("slice", "lane")
    ]
    partition_counts = materialize(
        combined.groupBy(join_keys).agg(*count_exprs).where("slices > 0 AND lanes > 0"),
        "tiles",
    )

    def assign_tiles(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        partitioned = salted_lookup(df, partition_counts, join_keys).withColumn(
            partition_col, _hash_partition_id(F.col(f"{partition_col}s"))
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return replicated.select(
            *(
                F.col(name).alias(name)
                for name in [*df.columns, partition_col, replica_col]
            )
        )

    def search_tile(rows: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _nearest_in_tile(rows, tile_probes, k)

    add_package_to_worker_path(index.sparkSession)
    tiles = (
        assign_tiles(index, "slice", "lane")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(probes, "lane", "slice").groupBy(tile_keys))
    )
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), num_partitions)


def _nearest_in_tile(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    if not rows.num_rows or not probes.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    rows = rows.sort_by("bucket")
    ids = rows["vec_id"].to_numpy()
    buckets = rows["bucket"].to_numpy()
    vectors, norms = _to_scaled_matrix(rows["embedding"])
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)
    shortlist_size = k + len(ids) - len(np.unique(ids))
    queries = zip(
        probes["vec_id"].to_numpy(),
        *_to_scaled_matrix(probes["embedding"]),
        probes["buckets"].to_numpy(),
    )
    results = []
    for query_id, query, query_norm, probed_buckets in queries:
        candidates = occurrences(buckets, probed_buckets)[0]
        candidates = _shortlist_candidates(
            unit_vectors,
            candidates[ids[candidates] != query_id],
            query / query_norm,
            shortlist_size,
        )
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * query_norm
        )
        top_indices = _top_k_distinct_ids(ids[candidates], scores, k)
        results.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )


def _shortlist_candidates(
    unit_vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray, count: int
) -> np.ndarray:
    """Return the candidate indices that may rank in the top ``count``, allowing for float32 rounding error."""
    if len(candidates) <= count:
        return candidates
    scores = unit_vectors.take(candidates, axis=0) @ query.astype(np.float32)
    error_bound = (len(query) + 2) * np.finfo(np.float32).eps
    return candidates[scores >= np.partition(scores, -count)[-count] - 2 * error_bound]


def _top_k_distinct_ids(ids: np.ndarray, scores: np.ndarray, k: int) -> list[int]:
    best_index_by_id = {}
    for idx in np.lexsort((ids, -scores)):
        best_index_by_id.setdefault(ids[idx], idx)
        if len(best_index_by_id) == k:
            break
    return list(best_index_by_id.values())


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension vectors and their norms, scaled by powers of two to avoid overflow when squaring."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _batch_by_dimension(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of rows with the same embedding dimension, along with their L2-normalised vectors."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in pc.unique(dimensions):
            dimension_batch = batch.filter(pc.equal(dimensions, dimension))
            for start in range(0, dimension_batch.num_rows, _VECTOR_BATCH_SIZE):
                chunk = dimension_batch.slice(start, _VECTOR_BATCH_SIZE)
                vectors, norms = _to_scaled_matrix(chunk["embedding"])
                yield chunk, vectors / norms[:, None]
