"""A flat proximity graph over the unit vectors of one shard (based on Subramanya et al., 2019).

A graph is an adjacency array with one row of neighbours per node, padded with -1. Search and pruning are
vectorised over batches of nodes, so each step takes only a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from keepstep.llm.arrays import concat_ranges

# Number of nodes per search or pruning batch.
_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    degree: int = 24
    beam: int = 24
    # Pruning factor (alpha). A candidate is pruned if a selected neighbour is this many times closer to it
    # than the node is. Values above 1 preserve long-range edges.
    slack: float = 1.2


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the highest total similarity to all others."""
    return int((points @ points.sum(axis=0)).argmax())


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Insert the points in batches of doubling size: search, prune, add the reverse edges, prune again."""
    graph = np.full((len(points), settings.degree), -1)
    entry_point = find_medoid(points)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), entry_point)
    )
    batch_size = 4
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, _BATCH_SIZE)
        candidates = greedy_search(
            points, graph, entry_point, points[batch], settings.beam
        )
        graph[batch] = robust_prune(points, batch, candidates, settings)
        reverse_edges = build_adjacency(
            len(points), graph[batch].ravel(), np.repeat(batch, settings.degree)
        )
        changed = np.flatnonzero(reverse_edges[:, 0] >= 0)
        graph[changed] = robust_prune(
            points,
            changed,
            np.hstack([graph[changed], reverse_edges[changed]]),
            settings,
        )
    return graph


def build_adjacency(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Build a padded adjacency array from an edge list, skipping edges with a negative endpoint."""
    is_edge = (src >= 0) & (dst >= 0)
    order = np.argsort(src[is_edge], kind="stable")
    degrees = np.bincount(src[is_edge], minlength=n_nodes)
    graph = np.full((n_nodes, max(1, degrees.max())), -1)
    graph[src[is_edge][order], concat_ranges(0, degrees)] = dst[is_edge][order]
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search best-first from `entry_point` and return each query's `beam_width` closest nodes found, nearest first."""
    results = np.full((len(queries), beam_width), -1)
    for start in range(0, len(queries), _BATCH_SIZE):
        batch = queries[start : start + _BATCH_SIZE]
        beam = results[start : start + _BATCH_SIZE]
        beam[:, 0] = entry_point
        scores = compute_similarities(points, beam, batch)
        is_open = beam >= 0
        # The extra column is a sentinel for the -1 padding and is always marked as visited.
        visited = np.zeros((len(batch), len(points) + 1), bool)
        visited[:, [entry_point, -1]] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            slot = is_open[active].argmax(axis=1)
            is_open[active, slot] = False
            neighbours = graph[beam[active, slot]]
            neighbours = np.where(visited[active[:, None], neighbours], -1, neighbours)
            visited[active[:, None], neighbours] = True
            merged_scores = np.hstack(
                [
                    scores[active],
                    compute_similarities(points, neighbours, batch[active]),
                ]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam_width],
            )
            scores[active] = merged_scores[top_k]
            beam[active] = np.hstack([beam[active], neighbours])[top_k]
            is_open[active] = np.hstack([is_open[active], neighbours >= 0])[top_k]
    return results


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours by repeatedly taking the nearest candidate and pruning those it makes redundant."""
    neighbours = np.full((len(nodes), settings.degree), -1)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        scores = compute_similarities(points, candidates[batch], points[nodes[batch]])
        rows = np.arange(len(scores))
        top_k = (
            rows[:, None],
            np.argsort(-scores, axis=1, kind="stable")[:, : 2 * settings.degree],
        )
        ranked = candidates[batch][top_k]
        distances = 1 - scores[top_k]
        vectors = points[ranked]
        # For unit vectors, one minus the similarity is half the squared distance.
        keep_mask = (
            settings.slack**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
            > distances[:, None, :]
        )
        is_eligible = ranked >= 0
        for slot in range(settings.degree):
            nearest = is_eligible.argmax(axis=1)
            neighbours[batch, slot] = np.where(
                is_eligible[rows, nearest], ranked[rows, nearest], -1
            )
            is_eligible &= keep_mask[rows, nearest]
            is_eligible[rows, nearest] = False
    return neighbours


def compute_similarities(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return each query's similarity to the nodes in its row of `nodes`, with -inf for padding."""
    rows, columns = np.nonzero(nodes >= 0)
    scores = np.full(nodes.shape, -np.inf, points.dtype)
    scores[rows, columns] = np.einsum(
        "ij,ij->i", points[nodes[rows, columns]], queries[rows]
    )
    return scores
