"""Tests for shared-prefix Viterbi, using SentencePiece and brute-force segmentation as references."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quayside.llm import queries
from quayside.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from quayside.llm.tokens import read_model_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, with_edge_case_ids
from tests.support.compare import values

MODEL_SOURCE = read_model_file(None, "piece_bpe_32k.model")
# Appending one of these protobuf fields overrides the model type while keeping its pieces and scores.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORDS = b"\x12\x02\x18\x03"
LIBRARY = SentencePieceProcessor(model_proto=MODEL_SOURCE)
MODEL = PieceModel(MODEL_SOURCE)
FRAGMENTS = [
    *" \n\t\r;aet7.é▁倉\U0001f3ed\x00",
    "   ",
    " " * 13,
    "the",
    "ing",
    "<s>",
    "----",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_bpe_model_matches_sentencepiece_and_round_trips(texts):
    ids = MODEL.encode(pa.array(texts))
    assert ids.to_pylist() == LIBRARY.encode(texts)
    assert MODEL.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_finds_highest_scoring_segmentation():
    def compute_best_score(word: str) -> float:
        splits = (
            (LIBRARY.piece_to_id(word[:end]), word[end:])
            for end in range(1, len(word) + 1)
        )
        return max(
            (
                LIBRARY.get_score(piece_id) + compute_best_score(suffix)
                for piece_id, suffix in splits
                if piece_id
            ),
            default=0,
        )

    words = random_text(1, 300).split()
    ids = PieceModel(MODEL_SOURCE + AS_UNIGRAM).encode(pa.array(words)).to_pylist()
    assert [sum(map(LIBRARY.get_score, piece_ids)) for piece_ids in ids] == [
        compute_best_score(f"▁{word}") for word in words
    ]
    assert ids == SentencePieceProcessor(model_proto=MODEL_SOURCE + AS_UNIGRAM).encode(
        words
    )


def test_each_trie_node_is_scored_once(monkeypatch):
    advance_spy = Mock(wraps=MODEL._advance)
    monkeypatch.setattr(MODEL, "_advance", advance_spy)
    words = [" there", " at", " the", " then", " a", " these"]
    ids = MODEL.segment([word.encode() for word in words])
    assert [np.frombuffer(buffer, "<i4").tolist() for buffer in ids] == LIBRARY.encode(
        [word[1:] for word in words]
    )
    assert advance_spy.call_count == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_unsupported_model_type_raises():
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceModel(MODEL_SOURCE + AS_WORDS)


def test_edge_case_rows_round_trip(spark):
    docs_df = documents(
        spark, with_edge_case_ids([*EDGE_CASE_TEXTS, random_text(0, 20_000)])
    )
    model = load_piece_model(spark)
    encoded_df = encode_pieces(docs_df, model)
    assert values(decode_pieces(encoded_df, model)) == values(
        docs_df.selectExpr("doc_id", "coalesce(text, '')")
    )
    assert encoded_df.filter("NOT lossless").isEmpty()
    assert not encode_pieces(documents(spark, [(1, "a▁b")]), model).first().lossless
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()


def test_invalid_ids_decode_to_placeholders(spark):
    rows = [(1, None), (2, [1, 2]), (3, [None, -1]), (4, [258])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert values(decode_pieces(encoded_df, load_piece_model(spark))) == [
        (1, ""),
        (2, ""),
        (3, "⁇  ⁇ "),
        (4, "�"),
    ]


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(ids := LIBRARY.encode(text)), True, ids) for doc_id, text in rows
    ]
    assert (
        sorted(map(tuple, queries.document_pieces(spark, sample_dir).collect()))
        == expected
    )
