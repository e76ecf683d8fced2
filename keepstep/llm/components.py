"""Connected components of an edge table, using union-find within partitions and star contraction across them."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepstep.llm.joins import skew_join_totals
from keepstep.llm.storage import materialize
from keepstep.operators.frames import aggregate, with_columns

EDGES_PER_TASK = 2_000_000

EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node in the (node, other) `edges` to its component's minimum node, omitting that node itself.

    Each task contracts its edges to stars. Between rounds, each edge's smaller endpoint is replaced by
    that endpoint's minimum neighbour (the large-star step of Kiveris et al., 2014). Edges are partitioned
    by their larger endpoint, so the edges of a high-degree centre are never collected in one task.
    """
    n_partitions = max(1, ceil(edges.count() / links_per_task))
    stars = materialize(
        edges.select("node", "other")
        .repartition(n_partitions)
        .mapInArrow(_contract_to_stars, EDGE_SCHEMA)
    )
    while n_partitions > 1 and not _are_disjoint_stars(stars):
        parents = aggregate(stars, ["node"], parent="min(other)").withColumnRenamed(
            "node", "other"
        )
        rewired_edges = skew_join_totals(stars, parents, ["other"], "left").selectExpr(
            "node", "coalesce(parent, other) AS other"
        )
        stars = materialize(
            rewired_edges.repartition(n_partitions, "node").mapInArrow(
                _contract_to_stars, EDGE_SCHEMA
            )
        )
    return stars.withColumnRenamed("other", "component")


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` by joining on `node`. Unmatched nodes are their own component."""
    return with_columns(
        nodes.join(components, "node", "left"), component="coalesce(component, node)"
    )


def with_component_ids(
    nodes: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`: the smallest value of `id_column` in the node's component."""
    labelled = with_components(nodes, components)
    return skew_join_totals(
        labelled,
        aggregate(labelled, ["component"], component_id=f"min({id_column})"),
        ["component"],
    )


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum connected node for each node from 0 to `n_nodes` - 1, using vectorised union-find."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, (left, right) = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[union_find(len(nodes), left, right)]
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def _are_disjoint_stars(stars: DataFrame) -> bool:
    endpoints = stars.selectExpr(
        "inline(array(struct(node, 1 AS is_leaf), struct(other AS node, 0 AS is_leaf)))"
    )
    degrees = aggregate(endpoints, ["node"], degree="count(*)", is_leaf="max(is_leaf)")
    return degrees.where("is_leaf = 1 AND degree > 1").isEmpty()
