"""Store deduplicated texts in compressed blocks and count their keys across the corpus.

Near-duplicate and substring searches both start by finding which features of a text occur elsewhere.
Each block shuffles pre-aggregated key counts to the shards that own those keys, and gets totals back
only for keys shared by several texts. A hot key found in a third of all texts therefore costs one
record per block, and a unique key costs about four bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keepstep.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    pack_by_partition,
    rebatch_by_bytes,
    unpack,
    with_constants,
)
from keepstep.llm.documents import ORDERED_ID, TEXT_BYTES, TEXT_DIGEST
from keepstep.llm.storage import get_shuffle_partitions, materialize
from keepstep.operators.frames import aggregate

BLOCK_BYTES = 4 * 2**20

# At this shard size, about one key in 2,000 has a 32-bit hash collision and is overcounted.
_KEYS_PER_SHARD = 2**21


@dataclass(frozen=True)
class Block:
    """A decompressed block: a ragged array of texts, each with its digest and minimum doc_id."""

    number: int
    digests: pa.Array
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        return cls(
            batch["block"][row_index].as_py(),
            batch["digests"][row_index].values,
            batch["doc_ids"][row_index].values.to_numpy(),
            np.frombuffer(
                zstandard.decompress(batch["texts"][row_index].as_py()), np.uint8
            ),
            batch["offsets"][row_index].values.to_numpy(),
        )


def build_text_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate texts into blocks of at most `block_bytes`, or one oversized text. Null is treated as empty text."""
    texts = documents.selectExpr(
        f"{ORDERED_ID} AS doc_id", f"{TEXT_DIGEST} AS digest", f"{TEXT_BYTES} AS text"
    )
    distinct_texts = aggregate(
        texts, ["digest"], doc_id="min(doc_id)", text="first(text)"
    )
    schema = "block long, n_bytes long, digests array<binary>, doc_ids array<long>, offsets array<long>, texts binary"
    return materialize(
        distinct_texts.mapInArrow(partial(_pack_blocks, block_bytes), schema)
    )


def estimate_shard_count(blocks: DataFrame, bytes_per_key: int) -> int:
    """Estimate the number of shards needed for the keys in `blocks`."""
    n_bytes = blocks.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    return max(
        get_shuffle_partitions(blocks.sparkSession),
        n_bytes // (bytes_per_key * _KEYS_PER_SHARD) + 1,
    )


def count_repeated_keys(
    blocks: DataFrame, keys_of: Callable[[Block], np.ndarray], n_shards: int
) -> DataFrame:
    """Return corpus-wide counts for each block's keys that occur more than once. See `lookup_key_counts`."""
    partial_counts = blocks.mapInArrow(
        partial(_emit_partial_counts, keys_of, n_shards),
        "shard long, keys binary, counts binary, block long",
    )
    return partial_counts.groupBy("shard").applyInArrow(
        _merge_shard_counts, "block long, keys binary, counts binary, shard long"
    )


def cogroup_by_block(
    blocks: DataFrame,
    df: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup `blocks` and `df` on the `block` column and apply `func` to each block and its rows."""
    cogrouped = blocks.groupBy("block").cogroup(df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, matching_rows: func(Block.of(block), matching_rows), schema
    )


def lookup_key_counts(
    keys: np.ndarray, repeated_counts: pa.Table, n_shards: int
) -> np.ndarray:
    """Look up the corpus-wide count of each key in a block, given that block's rows from `count_repeated_keys`.

    Counts are never underestimated, and a key has the same count in every block.
    """
    repeated_keys, offsets = unpack(repeated_counts["keys"], np.uint32)
    counts = np.ones(len(keys), np.int64)
    if len(repeated_keys):
        repeated_keys = (
            np.repeat(
                repeated_counts["shard"].to_numpy().astype(np.uint64) << 32,
                np.diff(offsets),
            )
            | repeated_keys
        )
        order = np.argsort(repeated_keys)
        sharded_keys = _to_sharded_keys(keys, n_shards)
        candidate_indices = order[
            np.minimum(
                np.searchsorted(repeated_keys[order], sharded_keys),
                len(repeated_keys) - 1,
            )
        ]
        is_match = repeated_keys[candidate_indices] == sharded_keys
        counts[is_match] = unpack(repeated_counts["counts"], np.int64)[0][
            candidate_indices[is_match]
        ]
    return counts


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        rebatch_by_bytes(batches, block_bytes), TaskContext.get().partitionId() << 20
    ):
        data, offsets = unpack(batch["text"])
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_bytes": [len(data)],
                "digests": [batch["digest"].to_pylist()],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "offsets": [offsets],
                "texts": [zstandard.compress(data.tobytes(), 1)],
            }
        )


def _to_sharded_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its shard id, keeping the lower 32 bits."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32 << 32) | (
        keys & np.uint64(2**32 - 1)
    )


def _emit_partial_counts(
    keys_of: Callable[[Block], np.ndarray],
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (
        Block.of(batch, row_index)
        for batch in batches
        for row_index in range(batch.num_rows)
    ):
        sharded_keys, counts = np.unique(
            _to_sharded_keys(keys_of(block), n_shards), return_counts=True
        )
        packed_counts = pack_by_partition(
            "shard",
            sharded_keys >> 32,
            keys=sharded_keys.astype(np.uint32),
            counts=counts.astype(np.uint16),
        )
        yield with_constants(packed_counts, block=block.number)


def _merge_shard_counts(asked: pa.Table) -> pa.Table:
    keys, offsets = unpack(asked["keys"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    run_offsets = np.append(find_run_starts(indexed_keys >> 32), len(keys))
    totals = np.empty(len(keys), np.int64)
    cumulative_counts = lengths_to_offsets(unpack(asked["counts"], np.uint16)[0][order])
    totals[order] = np.repeat(
        np.diff(cumulative_counts[run_offsets]), np.diff(run_offsets)
    )
    repeated_indices = np.flatnonzero(totals > 1)
    block_ids = asked["block"].to_numpy()[
        np.searchsorted(offsets, repeated_indices, "right") - 1
    ]
    packed_counts = pack_by_partition(
        "block", block_ids, keys=keys[repeated_indices], counts=totals[repeated_indices]
    )
    return pa.table(with_constants(packed_counts, shard=asked["shard"][0]))
