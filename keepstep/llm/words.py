"""Vectorized 64-bit hashing of words and word n-grams in batches of UTF-8 texts."""

from itertools import pairwise

import numpy as np

from keepstep.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges, mix64

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )


def tokenize_and_hash(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace (space and bytes 9 to 13), returning word hashes and per-text offsets."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in eight-byte chunks. Only spans longer than eight bytes need the second pass."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        extend(mix64(tail_chunks), offsets.view(np.uint64)),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return extend(hashes, lengths.view(np.uint64))


def extend(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence with one word appended."""
    return mix64(sequences * _ODD_FACTOR + words)


def build_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the distinct `width`-word shingles of each ASCII-lowercased text. Fewer words form a single shingle."""
    word_hashes, word_offsets = tokenize_and_hash(lower_ascii(data), offsets)
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = padded[: padded_offsets[-1]]
    for shift in range(1, width):
        hashes = hashes * _ODD_FACTOR + padded[shift : shift + padded_offsets[-1]]
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return deduplicate_per_row(
        mix64(hashes[concat_ranges(padded_offsets[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def deduplicate_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, offsets)
