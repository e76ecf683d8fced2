"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Candidates are generated by prefix filtering: under any global shingle ordering, two similar sets must
share a shingle in their prefixes. Several orderings are used. Each sorts rare shingles first and uses a
different hash to break ties between shingles of similar frequency. The first ordering generates
candidates, which are verified only if their prefixes also overlap under every other ordering.

Candidate pairs are never shuffled. Texts that share a prefix shingle form a candidate group, which is
split into tiles of bounded size. The first pass self-joins each tile, which already connects most of a
large cluster of near-duplicates. The second pass compares only the texts outside their group's largest
component against the other tiles. No edge that could change a component is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepstep.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    row_sums,
    mix64,
    unpack,
)
from keepstep.llm.blocks import (
    BLOCK_BYTES,
    Block,
    estimate_shard_count,
    lookup_key_counts,
    cogroup_by_block,
    count_repeated_keys,
    build_text_blocks,
)
from keepstep.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    with_components,
    with_component_ids,
)
from keepstep.llm.documents import NULL_ID_SENTINEL, TEXT_DIGEST
from keepstep.llm.joins import skew_join_totals
from keepstep.llm.storage import materialize, stores_result
from keepstep.llm.words import build_shingle_sets
from keepstep.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class JaccardSettings:
    """Only `threshold` and `shingle_words` affect the result; the other settings tune performance."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    # Number of global shingle orderings (at most 8).
    orders: int = 3
    tile_shingles: int = 400_000
    block_bytes: int = BLOCK_BYTES


# `shared` holds the shingles that also occur in other texts; `prefixes` has a bitmask for each, one bit per ordering.
# `leading` is the prefix under the first ordering. The smaller set of a pair needs only its first `n_short` entries.
_SHINGLE_SET_SCHEMA = (
    "node long, digest binary, doc_id long, n_shingles long, n_shared long, "
    "shared binary, prefixes binary, leading array<long>, n_short long"
)
_BYTES_PER_SHINGLE = 6


@stores_result
def group_similar(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the connected component's minimum doc_id) for each input row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than the shingle length yields
    a single shingle. Two documents are connected if their similarity is at least the threshold. Shingles are
    compared by their 64-bit hashes.

    Null, empty and blank texts have no shingles and match nothing. Identical rows are treated as duplicates;
    rows that only share an id are separate documents. Null ids are ignored when taking the minimum, so
    component_id is null only if no member has an id. Empty input produces an empty result.
    """
    shingle_sets = _build_shingle_sets(documents, settings)
    candidate_groups = materialize(_group_by_anchor(shingle_sets))
    tiled = materialize(_assign_tiles(candidate_groups, ["anchor"], settings))
    edges = materialize(
        _link_cells(_build_single_tile_cells(tiled), shingle_sets, settings)
    )
    components = connected_components(edges)

    multi_tile_groups = tiled.where("n_tiles > 1").select(candidate_groups.columns)
    if not multi_tile_groups.isEmpty():
        cross_tile_edges = _link_cells(
            _build_tile_pair_cells(
                with_components(multi_tile_groups, components), settings
            ),
            shingle_sets,
            settings,
        )
        components = connected_components(edges.union(materialize(cross_tile_edges)))

    text_components = with_component_ids(
        shingle_sets.select("node", "digest", "doc_id", "n_shingles"),
        components,
        "doc_id",
    )
    doc_digests = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{TEXT_DIGEST} AS digest"
    )
    return doc_digests.join(text_components.drop("doc_id"), "digest").selectExpr(
        "doc_id",
        "n_shingles",
        f"IF(n_shingles = 0, doc_id, nullif(component_id, {NULL_ID_SENTINEL})) AS component_id",
    )


@stores_result
def _build_shingle_sets(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    blocks = build_text_blocks(documents, settings.block_bytes)
    n_shards = estimate_shard_count(blocks, _BYTES_PER_SHINGLE)
    repeats = count_repeated_keys(
        blocks,
        lambda b: build_shingle_sets(b.data, b.offsets, settings.shingle_words)[0],
        n_shards,
    )
    return cogroup_by_block(
        blocks,
        repeats,
        partial(_extract_prefixes, settings, n_shards),
        _SHINGLE_SET_SCHEMA,
    )


def _extract_prefixes(
    settings: JaccardSettings, n_shards: int, block: Block, repeats: pa.Table
) -> pa.Table:
    """Extract each text's shared shingles and prefixes. A text whose prefix has only unique shingles cannot match."""
    shingles, offsets = build_shingle_sets(
        block.data, block.offsets, settings.shingle_words
    )
    counts = lookup_key_counts(shingles, repeats, n_shards)
    sizes = np.diff(offsets)
    n_shared = row_sums(counts > 1, offsets)

    def count_shared_in_prefix(min_overlap: Fraction) -> np.ndarray:
        return np.maximum(
            n_shared + sizes * min_overlap.numerator // -min_overlap.denominator + 1, 0
        ) * (sizes > 0)

    prefix_lengths = count_shared_in_prefix(settings.threshold)
    keep_mask = (counts > 1) & np.repeat(prefix_lengths > 0, sizes)
    shared = shingles[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets))
    frequency_buckets = np.ceil(np.log2(counts[keep_mask])).astype(np.uint64) << 58
    row_indices = offsets_to_row_indices(offsets).astype(np.uint16)
    prefix_positions = concat_ranges(offsets[:-1], prefix_lengths)

    prefix_indices = [
        np.lexsort(
            (frequency_buckets | mix64(shared + np.uint64(order)) >> 6, row_indices)
        )[prefix_positions]
        for order in range(settings.orders)
    ]
    prefixes = np.zeros(len(shared), np.uint8)
    for order, indices in enumerate(prefix_indices):
        prefixes[indices] |= 1 << order
    return pa.table(
        {
            "node": (block.number << 16) + np.arange(len(sizes)),
            "digest": block.digests,
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "shared": pack(shared, offsets),
            "prefixes": pack(prefixes, offsets),
            "leading": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths),
                shared[prefix_indices[0]].view(np.int64),
            ),
            "n_short": count_shared_in_prefix(
                2 * settings.threshold / (1 + settings.threshold)
            ),
        }
    )


def _group_by_anchor(shingle_sets: DataFrame) -> DataFrame:
    """Group the texts that share a prefix shingle, keyed by their minimum node id (the anchor).

    Near-duplicates share many prefix shingles but few anchors, so each set is shuffled only a few times.
    """
    postings = shingle_sets.selectExpr(
        "node", "n_shared", "n_short", "posexplode(leading) AS (place, shingle)"
    ).selectExpr("shingle", "node", "n_shared", "place < n_short AS is_short")
    buckets = aggregate(
        postings,
        ["shingle"],
        anchor="min(node)",
        is_open="count(*) > 1 AND bool_or(is_short)",
    )
    members = skew_join_totals(postings, buckets.where("is_open"), ["shingle"])
    return aggregate(
        members,
        ["anchor", "node"],
        n_shared="max(n_shared)",
        is_short="bool_or(is_short)",
    )


def _assign_tiles(
    members: DataFrame, group_keys: list[str], settings: JaccardSettings
) -> DataFrame:
    tile_counts = aggregate(
        members, group_keys, n_tiles=f"ceil(sum(n_shared) / {settings.tile_shingles})"
    )
    return with_columns(
        skew_join_totals(members, tile_counts, group_keys),
        tile="pmod(xxhash64(anchor, node), n_tiles)",
    )


def _build_single_tile_cells(tiled: DataFrame) -> DataFrame:
    """Build one comparison cell per tile, replicating 1/8 of the texts to a second tile to connect the tiles."""
    replica_tile_expr = (
        "IF(pmod(hash(node), 8) = 0, pmod(xxhash64(node, anchor), n_tiles), tile)"
    )
    return tiled.selectExpr(
        "anchor",
        "node",
        "node AS component",
        f"explode(array_distinct(array(tile, {replica_tile_expr}))) AS cell",
    )


def _build_tile_pair_cells(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build one comparison cell per tile pair that could contain an edge between two components.

    Such an edge has an endpoint outside the group's largest component, and an endpoint with a short prefix.
    """
    members = materialize(members)
    component_sizes = aggregate(members, ["anchor", "component"], size="count(*)")
    largest = aggregate(
        component_sizes,
        ["anchor"],
        largest="max(struct(size, component)).component",
        n_components="count(*)",
    )
    multi_component_groups = skew_join_totals(
        members, largest.where("n_components > 1"), ["anchor"]
    )
    candidates = materialize(
        with_columns(multi_component_groups, is_outside="component <> largest")
    )
    tiled = materialize(
        _assign_tiles(
            candidates, ["anchor", "is_outside", "is_short"], settings
        ).selectExpr(
            "anchor", "node", "component", "struct(is_outside, is_short, tile) AS tile"
        )
    )
    tiles = tiled.select("anchor", "tile").distinct()
    return tiled.join(pair_tiles(tiles), ["anchor", "tile"]).drop("tile")


def pair_tiles(tiles: DataFrame) -> DataFrame:
    """Return the cells for each (anchor, tile), where tile is a struct of is_outside, is_short and a tile number.

    The left side of the join has only outside tiles, so cost is linear in the largest component's tile count.
    That component's tiles sort before all outside tiles, and each pair is generated from its greater tile.
    """
    return (
        tiles.where("tile.is_outside")
        .join(tiles.withColumnRenamed("tile", "other"), "anchor")
        .where("other <= tile AND (tile.is_short OR other.is_short)")
        .selectExpr(
            "anchor",
            "array_distinct(array(tile, other)) AS pair",
            "xxhash64(other, tile) AS cell",
        )
        .selectExpr("anchor", "explode(pair) AS tile", "cell")
    )


def _link_cells(
    cells: DataFrame, shingle_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    candidate_sets = shingle_sets.where("size(leading) > 0").select(
        "node", "n_shingles", "shared", "prefixes"
    )
    grouped = cells.join(candidate_sets, "node").groupBy("anchor", "cell")
    return grouped.applyInArrow(
        lambda rows: _find_cell_edges(settings, rows), EDGE_SCHEMA
    )


def _find_cell_edges(settings: JaccardSettings, rows: pa.Table) -> pa.Table:
    """Return a spanning forest of one cell's similarity graph, so there are no more edges than texts.

    Each probe text is compared with all texts in other components. Texts in the largest component need not probe.
    """
    nodes = rows["node"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    labels = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    shared, offsets = unpack(rows["shared"], np.uint64)
    vocabulary, tokens = np.unique(shared, return_inverse=True)
    prefixes = unpack(rows["prefixes"])[0]
    lengths = np.diff(offsets)
    prefix_indices = np.flatnonzero(prefixes)
    prefix_tokens = tokens[prefix_indices]
    prefix_bits = prefixes[prefix_indices]
    prefix_starts = np.searchsorted(prefix_indices, offsets[:-1])
    numerator, denominator = settings.threshold.as_integer_ratio()

    def find_matches(probe: int) -> np.ndarray:
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        token_flags = np.zeros(len(vocabulary), np.uint8)
        token_flags[tokens[probe_slice]] = prefixes[probe_slice]
        matched_orders = np.bitwise_or.reduceat(
            token_flags[prefix_tokens] & prefix_bits, prefix_starts
        )
        prefix_filter = matched_orders == 2**settings.orders - 1
        length_filter = denominator * np.minimum(
            sizes, sizes[probe]
        ) >= numerator * np.maximum(sizes, sizes[probe])
        candidates = np.flatnonzero(
            prefix_filter & length_filter & (labels != labels[probe])
        )
        token_flags[tokens[probe_slice]] = 1
        overlaps = row_sums(
            token_flags[
                tokens[concat_ranges(offsets[candidates], lengths[candidates])]
            ],
            lengths_to_offsets(lengths[candidates]),
        )
        return candidates[
            denominator * overlaps
            >= numerator * (sizes[candidates] + sizes[probe] - overlaps)
        ]

    edges, unvisited = [], np.ones(len(nodes), bool)
    while (pending := unvisited & (labels != np.bincount(labels).argmax())).any():
        probe = pending.argmax()
        unvisited[probe] = False
        matches = find_matches(probe)
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(nodes[probe], other) for other in nodes[matches[first_indices]]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
