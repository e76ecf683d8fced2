"""Vectorised SentencePiece text normalisation that tracks each output byte's offset in the original text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from keepstep.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

SPACE = 0x20
# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class NormalizedTexts:
    """Normalised texts as a ragged array, with space markers replaced by spaces."""

    data: np.ndarray
    offsets: np.ndarray
    # For each byte, the start offset of its source span in the original data.
    sources: np.ndarray
    # For each text, the end offset of its last byte's source span.
    ends: np.ndarray


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message, such as a model file."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field, message[position - size : position]


class Normalizer:
    """Applies a serialised `NormalizerSpec`: its precompiled character map, then its whitespace rules."""

    def __init__(self, spec: bytes):
        fields = dict(iter_protobuf_fields(spec))
        charsmap = fields.get(2, b"")
        self.adds_prefix = bool(fields.get(3, 1))
        self.squeezes = bool(fields.get(4, 1))
        # The map is a double-array trie, preceded by its size and followed by null-terminated replacements.
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._is_key = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = np.frombuffer(charsmap[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> NormalizedTexts:
        """Normalise valid UTF-8 texts."""
        mapped, starts, lengths = self._map_characters(data, offsets)
        source_offsets = np.repeat(starts, lengths)
        prefix_offsets = offsets[:-1]
        ends = offsets[1:].copy()
        if self.squeezes:
            is_space = (lengths == 1) & (
                np.append(mapped, 0)[lengths_to_offsets(lengths)[:-1]] == SPACE
            )
            non_space_starts = np.append(starts[~is_space], len(data))
            prefix_offsets = non_space_starts[
                np.searchsorted(non_space_starts, prefix_offsets)
            ]
            keep = ~_find_redundant_spaces(
                mapped, source_offsets, np.searchsorted(source_offsets, offsets)
            )
            mapped = mapped[keep]
            source_offsets = source_offsets[keep]
        mapped, source_offsets = _marks_to_spaces(mapped, source_offsets)
        if self.adds_prefix:
            has_text = prefix_offsets < ends
            insert_at = np.searchsorted(source_offsets, offsets[:-1][has_text])
            mapped = np.insert(mapped, insert_at, SPACE)
            source_offsets = np.insert(
                source_offsets, insert_at, prefix_offsets[has_text]
            )
        bounds = np.searchsorted(source_offsets, offsets)
        if self.squeezes:
            non_space_ends = np.append(0, np.flatnonzero(mapped != SPACE) + 1)
            stops = np.maximum(
                non_space_ends[
                    np.searchsorted(non_space_ends, bounds[1:], "right") - 1
                ],
                bounds[:-1],
            )
            ends[stops < bounds[1:]] = source_offsets[stops[stops < bounds[1:]]]
            keep = concat_ranges(bounds[:-1], stops - bounds[:-1])
            mapped = mapped[keep]
            source_offsets = source_offsets[keep]
            bounds = lengths_to_offsets(stops - bounds[:-1])
        return NormalizedTexts(mapped, bounds, source_offsets, ends)

    def _map_characters(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the character map left to right by longest-prefix match, copying unmatched characters.

        Returns the mapped bytes, plus the input offset and output byte length of each replacement or copy.
        """
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        lengths = np.diff(starts, append=len(data))
        if not len(self._labels):
            return data, starts, lengths
        match_lengths, values = self._longest_prefixes(
            data, starts, offsets[np.searchsorted(offsets, starts, "right")]
        )
        is_visited = np.ones(len(starts), bool)
        for i in np.flatnonzero(match_lengths > lengths):
            if is_visited[i]:
                is_visited[
                    i + 1 : np.searchsorted(starts, starts[i] + match_lengths[i])
                ] = False
        read_offsets = starts.copy()
        is_replaced = match_lengths > 0
        values = values[is_replaced]
        read_offsets[is_replaced] = len(data) + values
        lengths[is_replaced] = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        read_offsets = read_offsets[is_visited]
        starts = starts[is_visited]
        lengths = lengths[is_visited]
        return (
            np.concatenate([data, self._replacements])[
                concat_ranges(read_offsets, lengths)
            ],
            starts,
            lengths,
        )

    def _longest_prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the length (0 if none) and value of the longest trie match at each offset in `starts`."""
        match_lengths = np.zeros(len(starts), np.int64)
        values = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(active):
            labels = data[starts[active] + depth]
            nodes = self._children[nodes] ^ labels
            depth = depth + 1
            exists = self._labels[nodes] == labels
            is_key = exists & self._is_key[nodes]
            match_lengths[active[is_key]], values[active[is_key]] = (
                depth,
                self._values[self._children[nodes[is_key]]],
            )
            can_advance = exists & (starts[active] + depth < limits[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
        return match_lengths, values


def _find_redundant_spaces(
    data: np.ndarray, source_offsets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of leading spaces and spaces whose source offset differs from that of the first in their run."""
    is_space = data == SPACE
    text_start = offsets[offsets_to_row_indices(offsets)]
    run_start = np.maximum.accumulate(
        np.where(is_space, text_start, np.arange(1, len(data) + 1))
    )
    return is_space & (
        (run_start == text_start)
        | (source_offsets != np.append(source_offsets, -1)[run_start])
    )


def _marks_to_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace literal space markers with spaces, since SentencePiece does not distinguish the two."""
    first, second, third = SPACE_MARK.encode()
    marker_starts = np.flatnonzero(data == first)
    marker_starts = marker_starts[
        (data[marker_starts + 1] == second) & (data[marker_starts + 2] == third)
    ]
    if not len(marker_starts):
        return data, source_offsets
    data = data.copy()
    continuation_indices = np.concatenate([marker_starts + 1, marker_starts + 2])
    data[marker_starts] = SPACE
    return np.delete(data, continuation_indices), np.delete(
        source_offsets, continuation_indices
    )
