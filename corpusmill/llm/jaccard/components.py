"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows and long paths shrink geometrically. Neighbours are only aggregated and
joined, never collected into adjacency lists, so one component can safely span most of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, stack, when

from corpusmill.operators.joins import aggregate_for_skew_join
from corpusmill.storage.workspace import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node of a component has no output row of its own.
    """
    edges = scratch.stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    neighbour_bounds = by_node.agg(
        F.min("other").alias("low"), F.max("other").alias("high")
    )
    return neighbour_bounds.filter("low < centre AND low < high").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = aggregate_for_skew_join(
        symmetric_edges, ["centre"], F.min(least("centre", "other")).alias("root")
    )
    larger_neighbours = symmetric_edges.filter("other > centre").join(
        min_nodes, "centre"
    )
    return larger_neighbours.select(col("other").alias("node"), "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_nodes = aggregate_for_skew_join(edges, ["node"], F.min("root").alias("low"))
    source_node = when(col("root") == col("low"), col("node")).otherwise(col("root"))
    return edges.join(min_nodes, "node").select(
        source_node.alias("node"), col("low").alias("root")
    )
