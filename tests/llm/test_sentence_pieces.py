"""Test lattice encoding against the SentencePiece library and with round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.builders import frame
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_documents,
    documents,
    prose,
)
from tollbook.llm import word_cache
from tollbook.llm.arrays import to_list_array
from tollbook.llm.lattice import PieceMatcher
from tollbook.llm.piece_model import load_piece_model
from tollbook.llm.queries import SENTENCEPIECE_MODEL, get_tokenizer_path
from tollbook.llm.sentence_pieces import decode_documents, encode_documents
from tollbook.llm.texts import to_code_points


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture
def proto():
    return ModelProto.FromString(
        Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    )


def encode(model, texts: list[str], cache=None) -> list[list[int]]:
    cache = cache or word_cache.WordCache(model.segment)
    return to_list_array(*cache.ids(*model.words(pa.array(texts)))).to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", min_size=1), min_size=1))
def test_binary_search_finds_every_occurrence_of_every_piece(texts):
    pieces = ["b", "aa", "ab", "abaab", "aaa", "a"]
    code_points, offsets = to_code_points(pa.array(texts))
    edges = PieceMatcher(pieces, range(len(pieces))).edges(code_points, offsets)
    assert sorted(zip(edges.starts, edges.pieces)) == [
        (offset + start, piece_id)
        for text, offset in zip(texts, offsets)
        for start in range(len(text))
        for piece_id, piece in enumerate(pieces)
        if text.startswith(piece, start)
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text() | st.text(" ▁=-.\netaions"), min_size=10))
def test_token_ids_match_sentencepiece_for_arbitrary_text(model, library, texts):
    assert encode(model, texts) == library.encode(texts)


def test_full_cache_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_CACHE_BYTES", 500)
    cache = word_cache.WordCache(model.segment)
    for texts in ([prose(seed % 3, 60)] for seed in range(6)):
        assert encode(model, texts, cache) == library.encode(texts)


def test_unigram_model_selects_most_likely_segmentation(proto, tmp_path):
    # Reuse the vocabulary with synthetic scores.
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(
        proto.pieces, np.random.default_rng(0).uniform(-12, -4, 32_000)
    ):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [*(prose(1, 30, language) for language in SYLLABLES), "unknown 𠀀 sign"]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode(load_piece_model(str(path)), texts) == expected


def test_rejects_lossy_model(proto, tmp_path):
    proto.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_piece_model(str(path))


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a" * 100_000, "a▁b"]
    encoded_df = encode_documents(
        make_edge_case_documents(spark, texts, "ids", "round_trip"), model
    )
    rows = encoded_df.collect()
    assert len(rows) == len(texts) + 2
    assert all(row.ids == library.encode(texts[row.doc_id or 0] or "") for row in rows)
    assert [texts[row.doc_id] for row in rows if not row.round_trip] == ["a▁b"]
    for doc_id, text in decode_documents(encoded_df, model).collect():
        assert text == (texts[doc_id or 0] or "").replace("▁", " ")
    assert encode_documents(documents(spark, []), model).isEmpty()


def test_invalid_token_ids_decode_to_replacement_characters(spark, model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6],
        [word_id, lead_byte_id],
    ]
    encoded_df = frame(
        spark, list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    decoded = [
        row.text for row in sorted(decode_documents(encoded_df, model).collect())
    ]
    assert decoded == ["", "", "word", "word" + " ⁇ " * 3, "word�"]
