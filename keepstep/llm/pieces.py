"""SentencePiece encoding and decoding, with each token's byte span in the original text.

Texts are normalised while tracking each byte's source offset, then split into words at boundaries that no
piece can cross. The sentencepiece library encodes the distinct words, and token boundaries are mapped back
to the original offsets. No shuffle is required, and the token ids match the library's output.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from keepstep.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    rebatch_by_bytes,
    unpack,
)
from keepstep.llm.normalizer import (
    SPACE,
    SPACE_MARK,
    NormalizedTexts,
    Normalizer,
    iter_protobuf_fields,
)

# Appending this to a serialised model disables its character map, dummy prefix and extra whitespace removal.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")
_BYTE_PAIR_ENCODING = 2

_SLICE_BYTES = 2**20
_CACHED_WORDS, _CACHED_WORD_BYTES = 500_000, 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a model file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def encode(
    documents: DataFrame, model_file: str | Path, packed: bool = False
) -> DataFrame:
    """Encode each input row as doc_id, n_tokens, ids, and the `starts` and `stops` of the tokens' UTF-8 byte spans.

    `ids` includes the BOS and EOS tokens, whose spans are empty. If one character produces several tokens,
    the last one gets its span. The three lists are integer arrays or, if `packed`, binary columns of
    little-endian 32-bit integers, matching the training shard format. Requires a BPE model with byte
    fallback.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate document ids
    are passed through. Empty input returns an empty result.
    """
    return _select_texts(documents).mapInArrow(
        partial(_encode, _broadcast_model(documents, model_file), packed),
        _token_schema(packed),
    )


def decode(tokens: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode `ids` (packed or not), adding or replacing the `decoded` column. Null `ids` decode to an empty string."""
    df = tokens.drop("decoded")
    schema = StructType([*df.schema, StructField("decoded", StringType())])
    return df.mapInArrow(partial(_decode, _broadcast_model(tokens, model_file)), schema)


def round_trip(
    documents: DataFrame, model_file: str | Path, packed: bool = False
) -> DataFrame:
    """Encode and then decode the documents, using one Python worker per task instead of two."""
    model = _broadcast_model(documents, model_file)
    return _select_texts(documents).mapInArrow(
        lambda batches: _decode(model, _encode(model, packed, batches)),
        f"{_token_schema(packed)}, decoded string",
    )


class PieceEncoder:
    """Encodes batches of texts within a single task, caching the token ids of short words."""

    def __init__(self, model: bytes):
        fields = dict(iter_protobuf_fields(model))
        trainer_spec = dict(iter_protobuf_fields(fields[2]))
        normalizer_spec = fields.get(3, b"")
        has_protected_symbols = 31 in trainer_spec and dict(
            iter_protobuf_fields(normalizer_spec)
        ).get(2)
        if (
            trainer_spec.get(3) != _BYTE_PAIR_ENCODING
            or not trainer_spec.get(35)
            or trainer_spec.get(24)
            or has_protected_symbols
        ):
            raise ValueError(
                "only byte-pair models with byte fallback, leading spaces and one character map fit"
            )
        self._normalizer = Normalizer(normalizer_spec)
        self._merger = processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self._piece_bytes = np.where(
            processor.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        self._splits_at_spaces = not any(re.search("[^ ] ", piece) for piece in pieces)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (3, n_tokens) array of ids, starts and stops for the batch, and each text's offset into it."""
        normalized = self._normalizer.normalize(data, offsets)
        ids, token_offsets = self._merge(normalized)
        counts = np.diff(token_offsets)
        text_starts = np.repeat(offsets[:-1], counts)
        starts = normalized.sources[lengths_to_offsets(self._piece_bytes[ids])[:-1]]
        stops = np.roll(starts, -1)
        stops[token_offsets[1:][counts > 0] - 1] = normalized.ends[counts > 0]

        output_offsets = lengths_to_offsets(counts + 2)
        tokens = np.zeros((3, output_offsets[-1]), "<i4")
        content_indices = concat_ranges(output_offsets[:-1] + 1, counts)
        for row, values in zip(
            tokens, (ids, starts - text_starts, stops - text_starts)
        ):
            row[content_indices] = values
        tokens[0, output_offsets[:-1]], tokens[0, output_offsets[1:] - 1] = (
            self._merger.bos_id(),
            self._merger.eos_id(),
        )
        tokens[1:, output_offsets[1:] - 1] = np.diff(offsets)
        return tokens, output_offsets

    def _merge(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        is_space = normalized.data == SPACE
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self._splits_at_spaces
        is_boundary[normalized.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack(normalized.data, boundaries).dictionary_encode()
        pieces = pa.array(
            self._pieces_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids, word_offsets = unpack(pieces.take(words.indices), "<i4")
        return ids, word_offsets[np.searchsorted(boundaries, normalized.offsets)]

    def _pieces_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        pieces = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(pieces) if cached is None]
        encoded = pa.array(
            self._merger.encode([words[i] for i in cache_misses], num_threads=1),
            pa.list_(pa.int32()),
        )
        packed = pack(encoded.values.to_numpy(), encoded.offsets.to_numpy()).to_numpy(
            zero_copy_only=False
        )
        for i, ids in zip(cache_misses, packed):
            pieces[i] = ids
            if len(words[i]) <= _CACHED_WORD_BYTES:
                self._known[words[i]] = ids
        return pieces


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )


def _token_schema(packed: bool) -> str:
    list_type = "binary" if packed else "array<int>"
    return f"doc_id long, n_tokens long, ids {list_type}, starts {list_type}, stops {list_type}"


def _broadcast_model(df: DataFrame, model_file: str | Path) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def _encode(
    model: Broadcast, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model.value)
    for batch in rebatch_by_bytes(batches, _SLICE_BYTES):
        tokens, offsets = encoder.encode(*unpack(batch["text"]))
        token_columns = [
            pack(row, offsets) if packed else pa.ListArray.from_arrays(offsets, row)
            for row in tokens
        ]
        columns = [batch["doc_id"], np.diff(offsets), *token_columns]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids", "starts", "stops"])


def _decode(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    for chunk in (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, batch.num_rows, 256)
    ):
        column = chunk["ids"]
        if pa.types.is_list(column.type):
            ids, offsets = column.flatten().to_numpy(), lengths_to_offsets(
                column.value_lengths().fill_null(0).to_numpy()
            )
        else:
            ids, offsets = unpack(column, "<i4")
        texts = [
            processor.decode(ids[start:stop].tolist())
            for start, stop in pairwise(offsets)
        ]
        yield chunk.append_column("decoded", pa.array(texts, pa.string()))
