"""Estimate missing list prices, since a repricing run would otherwise clear the matching lines' prices.

The model is a least-squares fit of ``log price = product effect + list effect``. A product's effect
is the mean of its log prices minus their list effects, so product effects can be eliminated. This
leaves a single linear system in the list effects, whose matrix is the Laplacian of the graph in
which price lists are connected by the products they share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.components import find_connected_components, with_components
from pricewright.operators.joins import lookup, salted_lookup
from pricewright.operators.prices import PRODUCT_KEY
from pricewright.schema import PRICE_KEY, PRICE_LISTS
from pricewright.sources.book import Source, open_book
from pricewright.sources.scratch import materialize

MAX_LISTS = 250_000
"""Bounds driver memory: each list effect is a model parameter that needs a few hundred values in the solver."""

_PRICE_LIST_KEY = ["price_list_id"]
_SEARCH_DIRECTIONS = 24
_TOLERANCE = 1e-18
_EPSILON = 1e-12


def missing_price_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return an ``estimated_price`` for each price list entry without a positive price.

    The estimate is null unless the product and list are connected through known prices.
    ``known_prices`` counts the product's positive prices across all lists.
    """
    log_price = F.when(F.col("unit_price") > 0, F.log("unit_price"))
    entries = open_book(spark, source)[PRICE_LISTS].groupBy(PRICE_KEY)
    entries = entries.agg(F.count(log_price).alias("n"), F.avg(log_price).alias("y"))
    entries = materialize(entries, "list-entries")
    known = entries.where("n > 0")
    missing = entries.where("n = 0")

    first_lists = known.groupBy("product_id").agg(
        F.min("price_list_id").alias("first_list")
    )
    roots = find_connected_components(
        lookup(known, first_lists, PRODUCT_KEY).select(*_PRICE_LIST_KEY, "first_list")
    )
    effects = with_components(
        _fit_list_effects(known), "price_list_id", roots, "component"
    )

    products = (
        lookup(known, effects, _PRICE_LIST_KEY)
        .groupBy("product_id", F.col("component").alias("product_component"))
        .agg(
            _weighted_mean(F.col("y") - F.col("effect")).alias("level"),
            F.sum("n").alias("known_prices"),
        )
    )
    is_connected = F.col("component") == F.col("product_component")
    return lookup(
        lookup(missing, effects, _PRICE_LIST_KEY, "left"), products, PRODUCT_KEY, "left"
    ).select(
        *PRICE_KEY,
        F.when(is_connected, F.exp(F.col("level") + F.col("effect"))).alias(
            "estimated_price"
        ),
        F.coalesce("known_prices", F.lit(0)).alias("known_prices"),
    )


def _weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by each entry's price count."""
    return F.sum(F.col("n") * value) / F.sum("n")


def _sum_deviations_by_list(known: DataFrame, **values: Column) -> DataFrame:
    """Sum each value's weighted deviations from its product mean, grouped by price list.

    Log prices give the right-hand side of the linear system; list effects give the left-hand side.
    """
    means = [
        _weighted_mean(value).alias(f"mean_{name}") for name, value in values.items()
    ]
    sums = [
        F.sum(F.col("n") * (value - F.col(f"mean_{name}"))).alias(name)
        for name, value in values.items()
    ]
    with_means = lookup(known, known.groupBy("product_id").agg(*means), PRODUCT_KEY)
    return with_means.groupBy(_PRICE_LIST_KEY).agg(F.sum("n").alias("weight"), *sums)


def _fit_list_effects(known: DataFrame) -> DataFrame:
    """Fit each price list's ``effect``, up to an additive constant per connected component."""
    spark = known.sparkSession
    system = (
        _sum_deviations_by_list(known, rhs=F.col("y"))
        .limit(MAX_LISTS + 1)
        .toArrow()
        .sort_by("price_list_id")
    )
    if system.num_rows > MAX_LISTS:
        raise ValueError(f"the model takes at most {MAX_LISTS} price lists")

    def to_dataframe(**vectors: np.ndarray) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"price_list_id": system["price_list_id"], **vectors})
        )

    def matmul(block: np.ndarray) -> np.ndarray:
        vectors = {f"vector_{i}": vector for i, vector in enumerate(block.T)}
        joined = salted_lookup(
            known, to_dataframe(**vectors), _PRICE_LIST_KEY, distinct_by=PRODUCT_KEY
        )
        result = _sum_deviations_by_list(
            joined, **{name: F.col(name) for name in vectors}
        ).toArrow()
        return np.column_stack(
            result.sort_by("price_list_id").select(list(vectors)).columns
        )

    return to_dataframe(
        effect=solve_block_cg(
            matmul, system["rhs"].to_numpy(), system["weight"].to_numpy()
        )
    )


def solve_block_cg(
    matmul: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve a consistent semidefinite system by block conjugate gradients, preconditioned by ``weights``.

    Each matrix multiplication scans the prices, so every iteration batches many search directions.
    The solver therefore needs at most about one scan per ``_SEARCH_DIRECTIONS`` unknowns.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    scale = weights[:, None]
    convergence_threshold = _TOLERANCE * max(rhs @ (rhs / weights), 1.0)
    block = np.random.default_rng(0).normal(size=(len(rhs), _SEARCH_DIRECTIONS))
    history = deque(maxlen=2)
    while residual @ (residual / weights) > convergence_threshold:
        if not history:
            block = np.column_stack([residual / weights, block])
        for directions, matvecs in [*history, *history]:
            block = block - directions @ (matvecs.T @ block)
        basis, singular_values, _ = np.linalg.svd(
            block * np.sqrt(scale), full_matrices=False
        )
        block = basis[:, singular_values > _EPSILON * singular_values[0]] / np.sqrt(
            scale
        )
        matvecs = matmul(block)
        eigenvalues, eigenvectors = np.linalg.eigh(block.T @ matvecs)
        eigenvectors = eigenvectors[:, eigenvalues > _EPSILON] / np.sqrt(
            eigenvalues[eigenvalues > _EPSILON]
        )
        if not eigenvectors.size:
            break
        directions = block @ eigenvectors
        matvecs = matvecs @ eigenvectors
        step_sizes = directions.T @ residual
        solution = solution + directions @ step_sizes
        residual = residual - matvecs @ step_sizes
        history.append((directions, matvecs))
        block = matvecs / scale
    return solution
