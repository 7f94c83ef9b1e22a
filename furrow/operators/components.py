"""Connected components of a graph represented as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A chain of n nodes takes about log n iterations, and
no step materializes a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import lookup_join
from furrow.session import measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns and is treated as undirected.
    """
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    # A checkpoint would keep Spark's size estimate, which each iteration raises to the fourth power.
    # After a dozen iterations, the estimate would be large enough to stall query planning.
    current_edges = measured(directed.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = measured(_small_star(_large_star(current_edges)))
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"])
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, to a root with no outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_node)")
    has_extra_edges = F.bool_or("is_node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("misplaced"))
        .filter("misplaced")
        .isEmpty()
    )
