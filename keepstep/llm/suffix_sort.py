"""Task-local string algorithms for substring deduplication.

A window is a fixed-length byte substring. Its anchor (minimizer) is the shorter substring within it with
the smallest hash, so equal windows have equal anchors at equal offsets. Adjacent windows usually share
an anchor. It is therefore enough to sort the suffixes that start at anchors, about 10% of all suffixes,
each with the few preceding bytes that its windows need.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keepstep.llm.arrays import sliding_uint64, concat_ranges, find_run_starts, mix64

# Windows per chunk, sized so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 2**16
_ODD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes by three-way radix quicksort (Bentley and Sedgewick, 1997), eight bytes per step.

    All unsorted partitions are split together, so each pass is a few vectorized operations. Returns the sort
    order and each sorted row's longest common prefix (LCP) with the previous row, in bytes rounded down to
    a multiple of eight.
    """
    words_per_key = keys.shape[1] // 8
    words = np.ascontiguousarray(keys).view(">u8").astype(np.uint64).ravel()
    order = np.arange(len(keys))
    lcp = np.full(len(keys), words_per_key)
    lcp[:1] = 0
    rng = np.random.default_rng(0)
    low = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (is_unsorted := (size > 1) & (depth < words_per_key)).any():
        low = low[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
        rows = order[concat_ranges(low, size)]
        word = words[rows * words_per_key + np.repeat(depth, size)]
        offsets = np.cumsum(size) - size
        pivot = np.repeat(word[offsets + rng.integers(size)], size)
        partitions, start = [], low
        for mask, depth_step in (
            (word < pivot, 0),
            (word == pivot, 1),
            (word > pivot, 0),
        ):
            count = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(start, count)] = rows[mask]
            is_new_boundary = (count > 0) & (start > low)
            lcp[start[is_new_boundary]] = depth[is_new_boundary]
            partitions.append((start, count, depth + depth_step))
            start = start + count
        low, size, depth = (np.concatenate(column) for column in zip(*partitions))
    return order, 8 * lcp


def sort_and_mark(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `multikey_quicksort` result plus a mask of sorted rows whose key also has a smaller doc_id."""
    order, lcp = multikey_quicksort(keys)
    starts = np.flatnonzero(lcp < keys.shape[1])
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[order], starts), np.diff(starts, append=len(order))
    )
    return order, lcp, doc_ids[order] > min_doc_ids


@dataclass(frozen=True)
class Anchoring:
    """Computes anchors and sort keys for windows of `length` bytes.

    A suffix key contains the suffix's first `length` bytes, the `slack` bytes preceding it, and the extent
    of its windows to the left and right of the anchor. Bytes outside that extent are zeroed.
    """

    length: int

    def __post_init__(self):
        if not 12 <= self.length <= 700:
            raise ValueError(
                "the length of a repeated string has to be between 12 and 700 bytes"
            )

    @property
    def anchor(self) -> int:
        return 2 * self.length // 3 // 8 * 8

    @property
    def slack(self) -> int:
        return self.length - self.anchor

    @property
    def suffix_width(self) -> int:
        return (self.length + self.slack + 2 + 7) // 8 * 8

    @property
    def window_width(self) -> int:
        return (self.length + 7) // 8 * 8

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash, its position, and the start offsets of its first and last windows."""
        is_valid_start = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.length - 1)
        is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        empty = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
        return tuple(
            np.concatenate(column)
            for column in zip(empty, *self._anchors_by_strip(data, is_valid_start))
        )

    def _anchors_by_strip(
        self, data: np.ndarray, is_valid_start: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for base in range(0, len(data) - self.length + 1, _CHUNK_SIZE):
            words = (
                sliding_uint64(data[base : base + _CHUNK_SIZE + self.length - 1])
                * _ODD_FACTORS[0]
            )
            words ^= words >> 29
            count = len(words) - self.anchor + 1
            hashes = np.zeros(count, np.uint64)
            for offset in range(0, self.anchor, 8):
                hashes += words[offset : offset + count]
                hashes *= _ODD_FACTORS[1]
            # Pack the position into the low 32 bits so that hash ties resolve to the leftmost position.
            minima = hashes >> 32 << 32 | np.arange(count, dtype=np.uint64)
            n_covered = 1
            while step := min(n_covered, self.slack + 1 - n_covered):
                minima = np.minimum(minima[:-step], minima[step:])
                n_covered = n_covered + step
            window_anchors = np.where(
                is_valid_start[base : base + len(minima)], minima.astype(np.int32), -1
            )
            run_starts = find_run_starts(window_anchors)
            is_valid = window_anchors[run_starts] >= 0
            first = run_starts[is_valid]
            last = np.append(run_starts[1:], len(window_anchors))[is_valid] - 1
            positions = window_anchors[first].astype(np.int64)
            yield mix64(hashes[positions]), base + positions, base + first, base + last

    def suffix_keys(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        length, slack = self.length, self.slack
        contexts = sliding_window_view(np.pad(data, (slack, length)), slack + length)[
            positions
        ]
        left_extent = positions - first
        right_extent = last + slack - positions
        columns = np.arange(slack + length)
        contexts *= (columns >= slack - np.arange(slack + 1)[:, None])[left_extent]
        contexts *= (columns < length + np.arange(slack + 1)[:, None])[right_extent]
        keys = np.zeros((len(positions), self.suffix_width), np.uint8)
        keys[:, :length], keys[:, length : length + slack] = (
            contexts[:, slack:],
            contexts[:, :slack],
        )
        keys[:, length + slack], keys[:, length + slack + 1] = left_extent, right_extent
        return keys

    def covered_bytes(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of bytes spanned by each suffix's windows."""
        return self.anchor + keys[:, self.length + self.slack :].sum(
            axis=1, dtype=np.int64
        )

    def windows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand suffixes into window keys, suffix indices, and offsets from each suffix's first window."""
        length, slack = self.length, self.slack
        contexts = np.hstack([keys[:, length : length + slack], keys[:, :length]])
        counts = self.covered_bytes(keys) - length + 1
        suffix_idx = np.repeat(np.arange(len(keys)), counts)
        window_offsets = concat_ranges(0, counts)
        columns = window_offsets + slack - keys[suffix_idx, length + slack]
        windows = np.zeros((len(suffix_idx), self.window_width), np.uint8)
        windows[:, :length] = sliding_window_view(contexts, length, axis=1)[
            suffix_idx, columns
        ]
        return windows, suffix_idx, window_offsets
