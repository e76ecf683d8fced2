from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from keepstep.llm import queries
from keepstep.llm.arrays import unpack
from keepstep.llm.pieces import PieceEncoder, decode, encode, resolve_tokenizer_path
from tests.llm.corpus import to_multiset, documents, edge_case_rows

MODEL_FILE = resolve_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_FILE))

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\t",
    "\n",
    "▁",
    "the",
    "e\u0301",
    "ﬁ",
    "ｶﾞ",
    "㍿",
    "¨",
    "\u00a0",
    "\x00",
    "\x01",
    "𝔘",
    "<s>",
    "한",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join),
    max_size=5,
)


def with_character_map(remove_extra_whitespaces, add_dummy_prefix):
    """Return the model with SentencePiece's precompiled NFKC map. Appended protobuf fields override existing ones."""
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    spec += bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces])
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return MODEL_FILE.read_bytes() + b"\x1a" + length_varint + spec


@pytest.fixture(
    scope="module", params=[None, (True, True), (False, True), (True, False)]
)
def both(request):
    model = (
        with_character_map(*request.param) if request.param else MODEL_FILE.read_bytes()
    )
    return PieceEncoder(model), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_token_ids_and_byte_spans_match_sentencepiece(both, texts):
    encoder, reference = both
    tokens, offsets = encoder.encode(*unpack(pa.array(texts, pa.string())))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        ids, starts, stops = tokens[:, start + 1 : stop - 1].tolist()
        expected = reference.encode(text.encode(), return_type="offset_mapping")
        assert ids == expected["ids"]
        assert list(zip(starts, stops)) == expected["offsets"]


def test_edge_case_rows_round_trip_with_contiguous_spans_covering_text(spark):
    rows = edge_case_rows() + [(1, " " * 100 + "wide"), (2, "naïve 𝔘\n")]
    actual = decode(encode(documents(spark, rows), MODEL_FILE), MODEL_FILE).collect()
    assert to_multiset((row.doc_id, row.decoded) for row in actual) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    for row in actual:
        assert row.ids == REFERENCE_TOKENIZER.encode(
            row.decoded, add_bos=True, add_eos=True
        ) and row.n_tokens == len(row.ids)
        assert [*row.starts, len(row.decoded.encode())] == [0, *row.stops]


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_and_decode(documents(spark, [])).collect() == []


def test_rejects_non_bpe_model():
    unigram_model = MODEL_FILE.read_bytes() + bytes.fromhex("1202 1801")
    with pytest.raises(ValueError, match="byte-pair"):
        PieceEncoder(unigram_model)


def test_query_matches_sentencepiece(spark, sample_folder, sample_texts):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        digests = (
            sha256(data).hexdigest()
            for data in (
                np.array(ids, "<u4").tobytes(),
                REFERENCE_TOKENIZER.decode(ids).encode(),
            )
        )
        return doc_id, len(ids), *digests

    result = queries.piece_round_trip(spark, sample_folder)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert to_multiset(result.collect()) == to_multiset(
        build_expected_row(*row) for row in sample_texts
    )
