"""Find near-duplicate vectors using a flat proximity graph with robust pruning.

Distinct vectors are clustered into overlapping shards of bounded size. Each shard builds a graph, and
each vector's adjacency lists are merged across its shards. Every shard then runs a greedy search from
its medoid for each vector and transitively expands the hits within the similarity threshold. The
resulting candidates are verified in double precision. Links are counted within tasks, so a group of
near-duplicates is never materialized as a table of pairs. Finally, per-vector recall is audited against
brute force. While recall is too low the overlap doubles, eventually falling back to exact all-pairs search.
"""

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit

from keepstep.llm.arrays import lengths_to_offsets, find_run_starts
from keepstep.llm.components import connected_components, union_find, with_component_ids
from keepstep.llm.joins import skew_join_totals
from keepstep.llm.proximity_graph import (
    GraphSettings,
    build_adjacency,
    build_graph,
    greedy_search,
    find_medoid,
    compute_similarities,
)
from keepstep.llm.storage import materialize, stores_result
from keepstep.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class EmbeddingSettings:
    """Search settings. `threshold` is the minimum cosine similarity for a link; the rest trade compute for recall."""

    threshold: float = 0.93
    # Target vectors per shard. A cluster still over twice this size is split into tiles, with a shard per tile pair.
    shard_size: int = 512
    # Maximum clusters per vector at each level, and maximum clusters that a shard is split into at each level.
    overlap: int = 4
    fan_out: int = 256
    # Vectors sampled per cluster to fit the centroids.
    sample_per_cluster: int = 48
    graph: GraphSettings = GraphSettings()
    # Links are also counted by brute force for every id divisible by `audit_every`, and for `audit_queries` vectors
    # sampled by digest to cover small tables and tables without such ids.
    audit_every: int = 100
    audit_queries: int = 1000
    # The overlap doubles while recall is below `min_recall`. Set `max_overlap` to cap compute at the cost of recall.
    min_recall: float = 0.95
    max_overlap: int | None = None

    @property
    def is_exhaustive(self) -> bool:
        """Whether to compare all pairs, because clustering would not reduce the number of comparisons."""
        return self.overlap**2 >= self.fan_out


# Vectors are only compared within a space, defined by label and dimension.
_SHARD_KEYS = ["space", "shard"]
_ROWS_PER_ASSIGNMENT = 20_000
_ROWS_PER_AUDIT = 20_000
# Searches run in single precision, so the threshold is relaxed by this margin.
_SEARCH_MARGIN = 1e-3


@stores_result
def link_similar(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Link (vec_id, embedding, label) rows that share a label and have cosine similarity at or above the threshold.

    Returns one row per input row: vec_id, n_links, component_id (the minimum vec_id in the connected
    component), kept, and audited_recall, which is null if no audited vector has a true link. Pairs below
    the threshold are never linked, and identical vectors always are.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to each
    other. Null ids are ignored when taking the minimum. Empty input produces an empty result.
    """
    hashed_vectors = _with_space_and_digest(embeddings)
    distinct_vectors = aggregate(
        hashed_vectors.where("digest IS NOT NULL"),
        ["digest"],
        space="first(space)",
        vector="first(vector)",
        vec_id="min(vec_id)",
        copies="count(*)",
        is_audited=f"bool_or(vec_id % {settings.audit_every} = 0)",
    )
    nodes = materialize(
        with_columns(distinct_vectors, node="monotonically_increasing_id()")
    )
    ground_truth = materialize(_count_true_links(nodes, settings))
    while True:
        matches = materialize(
            _search_shards(_build_overlapping_shards(nodes, settings), settings)
        )
        link_counts = materialize(aggregate(matches, ["node"], n_found="sum(n_found)"))
        recall = audit_recall(ground_truth, link_counts)
        next_overlap = min(
            2 * settings.overlap, settings.max_overlap or settings.fan_out
        )
        if (
            recall is None
            or recall >= settings.min_recall
            or settings.is_exhaustive
            or next_overlap <= settings.overlap
        ):
            break
        settings = replace(settings, overlap=next_overlap)

    components = connected_components(matches.where("node <> other"))
    results = with_component_ids(
        nodes.select("node", "digest", "vec_id", "copies"), components, "vec_id"
    )
    return (
        hashed_vectors.join(
            results.drop("vec_id").join(link_counts, "node", "left"), "digest", "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_found, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
        .withColumn("audited_recall", lit(recall).cast("double"))
    )


def audit_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float | None:
    """Return the mean recall over audited vectors, or None if none of them has a true link.

    Recall is macro-averaged. With a micro-average, one large group's links would mask missed isolated pairs.
    """
    return (
        ground_truth.join(link_counts, "node", "left")
        .selectExpr("avg(coalesce(n_found, 0) / n_true)")
        .first()[0]
    )


def _count_true_links(nodes: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Count links for audited vectors that have any. The sample grows with the input, so both sides are partitioned."""
    vectors = nodes.select("space", "node", "digest", "copies", "vector", "is_audited")
    digest_sample = (
        vectors.orderBy("digest")
        .limit(settings.audit_queries)
        .where("is_audited IS NOT TRUE")
    )
    queries = materialize(vectors.where("is_audited").union(digest_sample))
    n_partitions_expr = f"ceil(count(*) / {_ROWS_PER_AUDIT})"
    partition_counts = materialize(
        aggregate(queries, ["space"], n_asked=n_partitions_expr).join(
            aggregate(nodes, ["space"], n_held=n_partitions_expr), "space"
        )
    )

    def group_by_partition_pair(
        df: DataFrame, hash_column: str, replica_column: str
    ) -> GroupedData:
        partition_exprs = {
            hash_column: f"pmod(xxhash64(digest), n_{hash_column})",
            replica_column: f"explode(sequence(0L, n_{replica_column} - 1))",
        }
        replicated = with_columns(df.join(partition_counts, "space"), **partition_exprs)
        return replicated.select(
            "space", "asked", "held", "node", "copies", "vector"
        ).groupBy("space", "asked", "held")

    cogrouped = group_by_partition_pair(queries, "asked", "held").cogroup(
        group_by_partition_pair(vectors, "held", "asked")
    )
    partial_counts = cogrouped.applyInArrow(
        lambda query_table, candidate_table: _count_links_brute_force(
            settings.threshold, query_table, candidate_table
        ),
        "node long, n_true long",
    )
    return aggregate(partial_counts, ["node"], n_true="sum(n_true)")


def _with_space_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add each vector's space and a digest of its space and values. Invalid vectors get a null digest."""
    is_valid = (
        "label IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    return (
        embeddings.selectExpr(
            "vec_id", "label", "CAST(embedding AS array<double>) AS vector"
        )
        .selectExpr("*", "concat(size(vector), ':', label) AS space")
        .selectExpr(
            "*",
            f"IF({is_valid}, unhex(sha2(space || CAST(vector AS string), 256)), NULL) AS digest",
        )
    )


def _build_overlapping_shards(
    nodes: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Return one row per (vector, shard) assignment. The largest space determines the number of clustering levels."""
    members = nodes.selectExpr(
        "space", "0L AS shard", "node", "digest", "copies", "vector"
    )
    max_space_size = (
        aggregate(members, _SHARD_KEYS, size="count(*)")
        .selectExpr("coalesce(max(size), 1)")
        .first()[0]
    )
    n_levels = ceil(
        log(
            max_space_size / settings.shard_size,
            max(2, settings.fan_out / settings.overlap),
        )
    )
    for _ in range(0 if settings.is_exhaustive else n_levels):
        members = materialize(_split_shards(members, settings))

    tile_size = 2 * settings.shard_size
    shard_sizes = aggregate(
        members, _SHARD_KEYS, n_tiles=f"ceil(count(*) / {tile_size})", size="count(*)"
    ).where("size > 1")
    tiled = with_columns(
        skew_join_totals(members, shard_sizes, _SHARD_KEYS),
        tile="pmod(xxhash64(digest), n_tiles)",
    )
    tile_pairs = with_columns(tiled, other="explode(sequence(0L, n_tiles - 1))").where(
        "other <> tile OR n_tiles = 1"
    )
    return with_columns(
        tile_pairs, shard="xxhash64(shard, least(tile, other), greatest(tile, other))"
    ).select(members.columns)


def _split_shards(members: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Fit centroids on a bounded sample of each oversized shard and assign its vectors to the nearest ones."""
    shard_sizes = aggregate(
        members,
        _SHARD_KEYS,
        size="count(*)",
        n_clusters=f"least(ceil(count(*) * {settings.overlap} / {settings.shard_size}), {settings.fan_out})",
        n_parts=f"ceil(count(*) / {_ROWS_PER_ASSIGNMENT})",
    )
    members_with_sizes = materialize(
        skew_join_totals(members, shard_sizes, _SHARD_KEYS)
    )
    is_oversized = col("n_clusters") > settings.overlap
    is_sampled = expr(
        f"pmod(xxhash64(digest, shard), size) < n_clusters * {settings.sample_per_cluster}"
    )
    sample = members_with_sizes.where(is_oversized & is_sampled)
    centroids = sample.groupBy(*_SHARD_KEYS).applyInArrow(
        lambda table: _fit_centroids(settings, table),
        "space string, shard long, part long, centres array<double>",
    )
    partitions = with_columns(
        members_with_sizes.where(is_oversized), part="pmod(xxhash64(digest), n_parts)"
    ).groupBy(*_SHARD_KEYS, "part")
    columns = members.columns
    assigned = partitions.cogroup(centroids.groupBy(*_SHARD_KEYS, "part")).applyInArrow(
        lambda table, centroid_table: _assign_clusters(
            settings, table.select(columns), centroid_table
        ),
        "space string, shard long, node long, digest binary, copies long, vector array<double>, cluster long",
    )
    resharded = with_columns(assigned, shard="xxhash64(shard, cluster)").select(columns)
    return resharded.union(members_with_sizes.where(~is_oversized).select(columns))


def _search_shards(members: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """For each shard and linked vector, return its link count in that shard and one node in its component."""
    shard_graphs = members.groupBy(*_SHARD_KEYS).applyInArrow(
        lambda table: _build_shard_graph(settings, table),
        "space string, shard long, node long, digest binary, copies long, vector array<double>, neighbours array<long>",
    )
    merged_graph = aggregate(
        shard_graphs,
        ["node"],
        **{name: f"first({name})" for name in ("space", "digest", "copies", "vector")},
        neighbours="sort_array(array_distinct(flatten(collect_list(neighbours))))",
        shards="collect_list(shard)",
    )
    grouped = with_columns(merged_graph, shard="explode(shards)").groupBy(*_SHARD_KEYS)
    return grouped.applyInArrow(
        lambda table: _search_shard_graph(settings, table),
        "node long, other long, n_found long",
    )


def _normalize_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _flatten_lists(table["vector"])[0].reshape(table.num_rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _flatten_lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), np.repeat(
        np.arange(len(column)), column.value_lengths().to_numpy()
    )


def _fit_centroids(settings: EmbeddingSettings, table: pa.Table) -> pa.Table:
    """Run spherical k-means, deduplicating centroids within the threshold so that near-duplicates stay together."""
    points = _normalize_vectors(table.sort_by("digest"))
    centroids = points[: table["n_clusters"][0].as_py()]
    for _ in range(8):
        sums = 1e-6 * centroids
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    centroids = centroids[
        ~np.tril(centroids @ centroids.T >= settings.threshold, -1).any(axis=1)
    ]
    n_partitions = table["n_parts"][0].as_py()
    shard_keys = table.select(_SHARD_KEYS).take(np.zeros(n_partitions, np.int64))
    return shard_keys.append_column("part", [np.arange(n_partitions)]).append_column(
        "centres", [[centroids.ravel()] * n_partitions]
    )


def _assign_clusters(
    settings: EmbeddingSettings, table: pa.Table, centroid_table: pa.Table
) -> pa.Table:
    """Assign each vector to its nearest centroid, and to others only if a linked vector could be nearest to them."""
    points = _normalize_vectors(table)
    centroids = (
        _flatten_lists(centroid_table["centres"])[0].reshape(-1, points.shape[1])
        if centroid_table.num_rows
        else points[:1]
    )
    scores = points @ centroids.T
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, : settings.overlap]
    scores = np.take_along_axis(scores, nearest, axis=1)
    centroid_distances = np.maximum(
        1 - (centroids @ centroids.T)[nearest[:, :1], nearest], 0
    )
    row_indices, ranks = np.nonzero(
        scores[:, :1] - scores
        <= 2 * np.sqrt((1 - settings.threshold) * centroid_distances)
    )
    return table.take(row_indices).append_column(
        "cluster", [nearest[row_indices, ranks]]
    )


def _build_shard_graph(settings: EmbeddingSettings, table: pa.Table) -> pa.Table:
    table = table.sort_by("digest")
    points = _normalize_vectors(table).astype(np.float32)
    graph = (
        np.full((len(points), 1), -1)
        if settings.is_exhaustive
        else build_graph(points, settings.graph)
    )
    neighbours = table["node"].to_numpy()[graph[graph >= 0]]
    return table.append_column(
        "neighbours",
        pa.ListArray.from_arrays(
            lengths_to_offsets((graph >= 0).sum(axis=1)), neighbours
        ),
    )


def _reach(
    settings: EmbeddingSettings, table: pa.Table, points: np.ndarray
) -> np.ndarray:
    """For each row, return the minimum row index reachable through graph hits within the search threshold."""
    nodes = table["node"].to_numpy()
    node_order = np.argsort(nodes)
    neighbours, sources = _flatten_lists(table["neighbours"])
    targets = node_order[
        np.searchsorted(nodes, neighbours, sorter=node_order) % len(nodes)
    ]
    graph = build_adjacency(
        len(nodes), sources, np.where(nodes[targets] == neighbours, targets, -1)
    )

    hits = np.hstack(
        [
            greedy_search(
                points, graph, find_medoid(points), points, settings.graph.beam
            ),
            graph,
        ]
    )
    query_indices, hit_indices = np.nonzero(
        compute_similarities(points, hits, points)
        >= settings.threshold - _SEARCH_MARGIN
    )
    return union_find(len(nodes), query_indices, hits[query_indices, hit_indices])


def _search_shard_graph(settings: EmbeddingSettings, table: pa.Table) -> pa.Table:
    table = table.sort_by("digest")
    nodes = table["node"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    points = _normalize_vectors(table)
    group_ids = (
        np.zeros_like(nodes)
        if settings.is_exhaustive
        else _reach(settings, table, points.astype(np.float32))
    )

    # To avoid double counting, a pair that shares several shards is counted only in the one with the lowest id.
    shards, row_indices = _flatten_lists(table["shards"])
    is_earlier = shards < table["shard"][0].as_py()
    earlier_shards, shard_indices = np.unique(shards[is_earlier], return_inverse=True)
    in_earlier_shard = np.zeros((len(nodes), len(earlier_shards)), np.float32)
    in_earlier_shard[row_indices[is_earlier], shard_indices] = 1

    n_found = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    order = np.argsort(group_ids, kind="stable")
    for group in (
        group
        for group in np.split(order, find_run_starts(group_ids[order])[1:])
        if len(group) > 1
    ):
        is_link = points[group] @ points[group].T >= settings.threshold
        np.fill_diagonal(is_link, False)
        n_found[group] = (
            is_link & (in_earlier_shard[group] @ in_earlier_shard[group].T == 0)
        ) @ copy_counts[group]
        roots[group] = nodes[
            group[union_find(len(group), *np.nonzero(np.triu(is_link)))]
        ]
    return pa.table({"node": nodes, "other": roots, "n_found": n_found}).filter(
        (n_found > 0) | (roots != nodes)
    )


def _count_links_brute_force(
    threshold: float, query_table: pa.Table, candidate_table: pa.Table
) -> pa.Table:
    query_nodes = query_table["node"].to_numpy()
    n_true = np.zeros(query_table.num_rows, np.int64)
    if query_table.num_rows and candidate_table.num_rows:
        queries = _normalize_vectors(query_table)
        candidates = _normalize_vectors(candidate_table)
        candidate_nodes = candidate_table["node"].to_numpy()
        copy_counts = candidate_table["copies"].to_numpy()
        for chunk in (
            slice(start, start + 128) for start in range(0, len(query_nodes), 128)
        ):
            n_true[chunk] = (
                (queries[chunk] @ candidates.T >= threshold)
                & (query_nodes[chunk, None] != candidate_nodes)
            ) @ copy_counts
    return pa.table({"node": query_nodes, "n_true": n_true}).filter(n_true > 0)
