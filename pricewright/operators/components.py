"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and long chains converge in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.joins import lookup
from pricewright.sources.scratch import materialize


def with_components(
    nodes: DataFrame, id_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Label ``nodes`` with their component's minimum node ID, given the result of ``find_connected_components``."""
    roots = components.select(
        F.col("high").alias(id_col), F.col("low").alias(output_col)
    )
    return lookup(nodes, roots, [id_col], "left").withColumn(
        output_col, F.coalesce(output_col, id_col)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) in a two-column edge list to its component's root (``low``).

    The root is the component's minimum node and has no row of its own.
    """
    src, dst = edges.columns
    oriented_edges = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)), "links")
    return oriented_edges


def _min_neighbours(edges: DataFrame, id_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(id_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    has_extra_edges = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
