"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never exceeds that of the input, and the algorithm converges in few iterations even on long chains.
"""

from pyspark.sql import DataFrame

from keepstep.operators.frames import aggregate
from keepstep.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its component.

    `input_edges` must have `node` and `neighbour` columns of the same orderable type.
    """
    edges = materialize(
        input_edges.where("node <> neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(edges, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate(edges, ["high"], least="min(low)")
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or points to exactly one root."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    degrees = aggregate(endpoints, ["node"], outgoing="sum(points)", total="count(*)")
    return degrees.where("outgoing > 0 AND total > 1").isEmpty()
