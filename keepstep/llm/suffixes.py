"""Remove substrings that already occur in an earlier document, using a distributed suffix sort.

Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted by multikey quicksort,
which makes duplicates adjacent. Very frequent prefixes span several buckets, so the local first
occurrences from those buckets are then compared across bucket boundaries.

Two lossless filters keep the shuffle size close to the corpus size. Only suffixes at anchors are sorted
(see `suffix_sort`), and only if their prefix occurs in more than one text.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, xxhash64

from keepstep.llm.arrays import (
    lengths_to_offsets,
    pack,
    row_sums,
    pack_by_partition,
    mix64,
    unpack,
    with_constants,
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
from keepstep.llm.documents import NULL_ID_SENTINEL, ORDERED_ID, TEXT_BYTES, TEXT_DIGEST
from keepstep.llm.storage import get_shuffle_partitions, materialize
from keepstep.llm.suffix_sort import Anchoring, sort_and_mark
from keepstep.llm.words import deduplicate_per_row, extend

SUFFIXES_PER_BUCKET = 100_000

# Limits on the sample collected to choose splitters. Each sampled suffix takes 40 bytes at the default length.
_MAX_SAMPLE = 2**22
_SAMPLE_PER_BUCKET = 64
_SAMPLE_PER_BLOCK = 1024

_BUCKETED_SCHEMA = (
    "target long, keys binary, doc_ids binary, blocks binary, starts binary"
)
_SORTED_SCHEMA = f"{_BUCKETED_SCHEMA}, lengths binary, is_cut boolean"
_REMOVAL_SCHEMA = "block long, starts binary, lengths binary"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_duplicate_substrings(
    documents_df: DataFrame,
    length: int = 50,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller doc_id.

    Returns doc_id, n_bytes, `removed` (merged ranges, as byte offsets) and `kept` (the remaining bytes; a range
    can split a multibyte character). Substrings never cross documents and are matched against the original input.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and identical
    rows are reported once. Null IDs sort last. Empty input produces an empty result.
    """
    anchoring = Anchoring(length)
    texts_df = documents_df.selectExpr(
        f"{ORDERED_ID} AS doc_id", f"{TEXT_BYTES} AS text"
    )
    has_min_length = F.length("text") >= length
    blocks_df = build_text_blocks(
        texts_df.where(has_min_length).withColumn("text", col("text").cast("string")),
        block_bytes,
    )
    removals_df = _find_removal_ranges(blocks_df, anchoring, bucket_suffixes)
    originals_df = cogroup_by_block(
        blocks_df,
        removals_df,
        _apply_removal_ranges,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )

    # Exact duplicates of an earlier text are removed in full, unless they are shorter than `length` bytes.
    original_keys_df = blocks_df.selectExpr(
        "inline(arrays_zip(digests, doc_ids)) AS (digest, doc_id)"
    )
    size_expr = f"bigint(length({TEXT_BYTES}))"
    remaining_df = documents_df.selectExpr(
        f"{ORDERED_ID} AS doc_id",
        f"{TEXT_DIGEST} AS digest",
        f"{size_expr} AS n_bytes",
        f"IF({size_expr} < {length}, {TEXT_BYTES}, X'') AS kept",
    )
    removed_expr = f"CAST(IF(n_bytes < {length}, array(), array(struct(0L, n_bytes))) AS {_SPANS_TYPE})"
    remaining_df = (
        remaining_df.join(original_keys_df, ["digest", "doc_id"], "left_anti")
        .distinct()
        .withColumn("removed", expr(removed_expr))
    )
    return originals_df.unionByName(remaining_df.drop("digest")).withColumn(
        "doc_id", nullif("doc_id", lit(NULL_ID_SENTINEL))
    )


def _find_removal_ranges(
    blocks_df: DataFrame, anchoring: Anchoring, bucket_suffixes: int
) -> DataFrame:
    """Return the byte ranges to remove from each block. Ranges may overlap."""
    n_shards = estimate_shard_count(blocks_df, anchoring.slack // 2 + 1)
    key_counts_df = materialize(
        count_repeated_keys(blocks_df, partial(_anchor_hashes, anchoring), n_shards)
    )
    splitters = blocks_df.sparkSession.sparkContext.broadcast(
        _choose_splitters(
            blocks_df, key_counts_df, anchoring, n_shards, bucket_suffixes
        )
    )

    def partition_suffixes(block: Block, key_counts: pa.Table) -> pa.Table:
        suffixes = _find_repeated_suffixes(anchoring, n_shards, block, key_counts)
        bucket_ids = np.searchsorted(splitters.value, _range_keys(anchoring, suffixes))
        return pa.table(pack_by_partition("target", bucket_ids, **suffixes))

    buckets = cogroup_by_block(
        blocks_df, key_counts_df, partition_suffixes, _BUCKETED_SCHEMA
    ).groupBy("target")
    sorted_df = materialize(
        buckets.applyInArrow(
            lambda bucket: _sort_bucket(anchoring, splitters.value, bucket),
            _SORTED_SCHEMA,
        )
    )
    cross_bucket_df = (
        sorted_df.where("NOT is_cut")
        .groupBy("target")
        .applyInArrow(lambda table: _compare_windows(anchoring, table), _REMOVAL_SCHEMA)
    )
    return (
        sorted_df.where("is_cut")
        .selectExpr("target AS block", "starts", "lengths")
        .union(cross_bucket_df)
    )


def _choose_splitters(
    blocks_df: DataFrame,
    key_counts_df: DataFrame,
    anchoring: Anchoring,
    n_shards: int,
    bucket_suffixes: int,
) -> np.ndarray:
    """Select evenly spaced range keys from a sample. They affect only bucket balance, not correctness."""
    n_repeats, n_blocks = key_counts_df.selectExpr(
        "coalesce(sum(length(keys)), 0) DIV 4", "count(DISTINCT block)"
    ).first()
    n_buckets = max(
        get_shuffle_partitions(blocks_df.sparkSession),
        ceil(n_repeats / bucket_suffixes),
    )
    n_sampled = min(n_buckets * _SAMPLE_PER_BUCKET, _MAX_SAMPLE)
    n_sampled_blocks = max(1, min(n_blocks, 8 + n_sampled // _SAMPLE_PER_BLOCK))
    sampled_blocks = [
        row.block
        for row in blocks_df.select("block")
        .orderBy(xxhash64("block"))
        .take(n_sampled_blocks)
    ]

    def sample_keys(block: Block, key_counts: pa.Table) -> pa.Table:
        keys = _range_keys(
            anchoring, _find_repeated_suffixes(anchoring, n_shards, block, key_counts)
        )
        return pa.table(
            {
                "keys": pack(
                    np.random.default_rng(0).permutation(keys)[
                        : n_sampled // n_sampled_blocks
                    ]
                )
            }
        )

    is_sampled = col("block").isin(sampled_blocks)
    sample_rows = cogroup_by_block(
        blocks_df.where(is_sampled),
        key_counts_df.where(is_sampled),
        sample_keys,
        "keys binary",
    ).collect()
    sample = np.sort(
        np.frombuffer(
            b"".join(row["keys"] for row in sample_rows), f"S{anchoring.anchor + 8}"
        )
    )
    return sample[:: max(1, len(sample) // n_buckets)][1:]


def _anchor_hashes(anchoring: Anchoring, block: Block) -> np.ndarray:
    hashes, positions, _, _ = anchoring.anchors(block.data, block.offsets)
    return deduplicate_per_row(hashes, np.searchsorted(positions, block.offsets))[0]


def _find_repeated_suffixes(
    anchoring: Anchoring, n_shards: int, block: Block, key_counts: pa.Table
) -> dict[str, np.ndarray]:
    hashes, *position_arrays = anchoring.anchors(block.data, block.offsets)
    is_repeated = lookup_key_counts(hashes, key_counts, n_shards) > 1
    positions, first, last = (column[is_repeated] for column in position_arrays)
    return {
        "keys": anchoring.suffix_keys(block.data, positions, first, last),
        "doc_ids": block.doc_ids[
            np.searchsorted(block.offsets, positions, "right") - 1
        ],
        "blocks": np.full(len(positions), block.number),
        "starts": first.astype(np.int32),
    }


def _range_keys(anchoring: Anchoring, suffixes: dict[str, np.ndarray]) -> np.ndarray:
    """Salt each suffix's prefix with a hash of its position, so that equal prefixes can be split across buckets."""
    salt = extend(
        suffixes["doc_ids"].view(np.uint64), suffixes["starts"].astype(np.uint64)
    )
    keys = np.hstack(
        [suffixes["keys"][:, : anchoring.anchor], salt.view(np.uint8).reshape(-1, 8)]
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _unpack_suffixes(table: pa.Table, key_width: int) -> tuple[np.ndarray, ...]:
    dtypes = {
        "keys": (np.uint8, key_width),
        "doc_ids": np.int64,
        "blocks": np.int64,
        "starts": np.int32,
    }
    return tuple(unpack(table[name], dtype)[0] for name, dtype in dtypes.items())


def _sort_bucket(
    anchoring: Anchoring, splitters: np.ndarray, table: pa.Table
) -> pa.Table:
    """Return the removal ranges found within one bucket, and the windows that need cross-bucket comparison."""
    keys, doc_ids, blocks, starts = _unpack_suffixes(table, anchoring.suffix_width)
    order, lcp, is_duplicate = sort_and_mark(keys, doc_ids)
    duplicate_idx = order[is_duplicate]
    removals = [
        (
            blocks[duplicate_idx],
            starts[duplicate_idx],
            anchoring.covered_bytes(keys)[duplicate_idx],
        )
    ]

    # Suffixes with the same anchor can differ and still share windows, so sort their individual windows.
    bucket_id = table["target"][0].as_py()
    bounds = (
        splitters[max(bucket_id - 1, 0) : bucket_id + 1]
        .copy()
        .view(np.uint8)
        .reshape(-1, anchoring.anchor + 8)
    )
    on_boundary = (
        (keys[:, None, : anchoring.anchor] == bounds[:, : anchoring.anchor])
        .all(axis=2)
        .any(axis=1)
    )
    anchor_ids = np.cumsum(lcp < anchoring.anchor)
    has_variants = np.bincount(anchor_ids[lcp < anchoring.suffix_width])[anchor_ids] > 1
    unresolved_idx = order[~is_duplicate & (has_variants | on_boundary[order])]
    windows, suffix_idx, window_offsets = anchoring.windows(keys[unresolved_idx])
    suffix_idx = unresolved_idx[suffix_idx]
    doc_ids = doc_ids[suffix_idx]
    blocks = blocks[suffix_idx]
    starts = (starts[suffix_idx] + window_offsets).astype(np.int32)
    order, _, is_duplicate = sort_and_mark(windows, doc_ids)
    duplicate_idx = np.sort(order[is_duplicate])
    removals.append(
        (
            blocks[duplicate_idx],
            starts[duplicate_idx],
            np.full(len(duplicate_idx), anchoring.length),
        )
    )

    boundary_idx = order[~is_duplicate & on_boundary[suffix_idx[order]]]
    targets = mix64(windows[boundary_idx].view(np.uint64)).sum(axis=1) % np.uint64(
        len(splitters) + 1
    )
    boundary_batch = pack_by_partition(
        "target",
        targets,
        keys=windows[boundary_idx],
        doc_ids=doc_ids[boundary_idx],
        blocks=blocks[boundary_idx],
        starts=starts[boundary_idx],
    )
    removal_batch = _partition_removal_ranges(
        "target", *(np.concatenate(column) for column in zip(*removals))
    )
    batches = [
        with_constants(boundary_batch, is_cut=False),
        with_constants(removal_batch, is_cut=True),
    ]
    return pa.concat_tables(map(pa.table, batches), promote_options="default")


def _compare_windows(anchoring: Anchoring, table: pa.Table) -> pa.Table:
    windows, doc_ids, blocks, starts = _unpack_suffixes(table, anchoring.window_width)
    order, _, is_duplicate = sort_and_mark(windows, doc_ids)
    duplicate_idx = order[is_duplicate]
    return pa.table(
        _partition_removal_ranges(
            "block",
            blocks[duplicate_idx],
            starts[duplicate_idx],
            np.full(len(duplicate_idx), anchoring.length),
        )
    )


def _partition_removal_ranges(
    partition_col: str, blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    return pack_by_partition(
        partition_col, blocks, starts=starts, lengths=lengths.astype(np.int16)
    )


def _apply_removal_ranges(block: Block, cuts: pa.Table) -> pa.Table:
    starts = unpack(cuts["starts"], np.int32)[0].astype(np.int64)
    stops = np.sort(starts + unpack(cuts["lengths"], np.int16)[0])
    starts.sort()
    # Merge overlapping and adjacent ranges, except across document boundaries.
    doc_idx = np.searchsorted(block.offsets, starts, "right")
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]

    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    run_lengths = np.diff(
        np.stack([starts, stops], axis=1).ravel(), prepend=0, append=len(block.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_bytes = np.diff(block.offsets)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": n_bytes,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pack(
                block.data[keep_mask],
                lengths_to_offsets(n_bytes - row_sums(stops - starts, span_offsets)),
            ),
        }
    )
