"""Ragged array utilities for Spark tasks. A ragged array is a flat values array plus row start offsets.

Small records are packed into binary cells before a shuffle, one row per source and target partition.
This avoids Spark's overhead of 20 to 30 bytes per row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Row indices within a slice must fit in 16 bits.
MAX_SLICE_ROWS = 2**16 - 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each row, or 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack a ragged array into one binary cell per row. Without offsets, all values form a single row."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    byte_offsets = pa.array(
        offsets * values.itemsize * int(np.prod(values.shape[1:]))
    ).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack_by_partition(
    key: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per partition, with its id in column `key` and its values from each column packed as binary."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order].astype(np.int64)
    starts = find_run_starts(partition_ids)
    offsets = np.append(starts, len(partition_ids))
    return pa.record_batch(
        {key: partition_ids[starts]}
        | {name: pack(v[order], offsets) for name, v in columns.items()}
    )


def with_constants(batch: pa.RecordBatch, /, **constants) -> pa.RecordBatch:
    for name, value in constants.items():
        batch = batch.append_column(name, pa.repeat(value, batch.num_rows))
    return batch


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to hold up to `max_bytes` of `text` each. An oversized row gets its own batch."""
    pending = []
    for batch in batches:
        slices = list(
            _split_batch(
                pa.concat_batches([*pending, batch]) if pending else batch, max_bytes
            )
        )
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )
    start = 0
    while start < batch.num_rows:
        n_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(n_within_limit, 1), MAX_SLICE_ROWS)
        yield batch.slice(start, n_rows)
        start += n_rows
