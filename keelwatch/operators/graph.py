"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter,
and the edge count never increases. A node's neighbours are only aggregated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_dimension
from keelwatch.sources.scratch import cleanup_intermediates, materialize


@cleanup_intermediates()
def find_connected_components(
    memberships: DataFrame, node_col: str, attribute_col: str
) -> DataFrame:
    """Group nodes that share an attribute, directly or transitively.

    Returns `node_col` and `root`, the smallest node in its component, for every non-root node.
    `memberships` must contain non-null (node, attribute) pairs and is scanned twice. Each node is
    linked only to the smallest node with the same attribute, so a frequent attribute does not
    produce a quadratic number of edges.
    """
    min_nodes = memberships.groupBy(attribute_col).agg(F.min(node_col).alias("low"))
    raw_edges = join_dimension(
        memberships, min_nodes, attribute_col, "inner"
    ).selectExpr(f"{node_col} AS high", "low")
    edges = materialize(raw_edges.where("high <> low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr(f"high AS {node_col}", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join_dimension(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        join_dimension(edges, min_neighbours, "high")
        .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
