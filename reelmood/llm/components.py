"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.staging import hint_shuffle_join, store, tidy


@tidy
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to ``root``, its component's smallest node.

    Root nodes are omitted. Steps alternate until every component is a star; they preserve
    connectivity and never increase the edge count. Each node's minimum neighbour is partially
    aggregated before the shuffle, so a high-degree node's edges never have to fit in one task.
    """
    oriented = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = store(oriented.filter("node != root").distinct())
    for step in cycle((_small_star, _large_star)):
        min_neighbours = store(_find_min_neighbours(edges))
        if min_neighbours.filter("tangled").isEmpty():
            return edges
        edges = store(
            step(
                edges, hint_shuffle_join(min_neighbours.select("vertex", "lowest"))
            ).distinct()
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each vertex that has a smaller neighbour.

    ``tangled`` flags vertices that are not yet the leaf of a star.
    """
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (vertex, lower)")
    return (
        endpoints.groupBy("vertex")
        .agg(F.min("lower").alias("lowest"), (F.count("*") > 1).alias("tangled"))
        .filter("lowest IS NOT NULL")
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    joined = edges.join(lowest, F.col("root") == F.col("vertex"), "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(lowest, F.col("node") == F.col("vertex"))
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
