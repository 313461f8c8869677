"""Tests for per-word encoding, token files and packing, using the library's full-text encoding as the reference."""

import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.packing import pack_sequences, unpack_sequences
from quayside.llm.token_files import TokenDataset, read_token_files, write_token_files
from quayside.llm.tokens import ByteLevelEncoder, encode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, with_edge_case_ids
from tests.support.compare import values

ROWS = with_edge_case_ids(
    [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(random_text(seed, seed) for seed in range(1, 40)),
    ]
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aéà7.'",
    "'s",
    "  ",
    "<|endoftext|>",
    "倉",
]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def id_sort_key(row) -> tuple:
    return row[0] is not None, row[0]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library_ids(text) for text in texts
    ]


def test_invalid_utf8_bytes_are_replaced(spark, encoder, library_ids):
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    assert np.frombuffer(
        encode_documents(malformed_df, encoder).first().ids, "<u2"
    ).tolist() == library_ids("a� b")


def test_tokenizer_that_modifies_text_is_rejected(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_files_store_all_documents_in_order_and_support_random_access(
    spark, encoder, library_ids, tmp_path
):
    layout = {"sequence_length": 64, "batch_sequences": 5, "file_count": 3}
    write_token_files(documents(spark, ROWS), str(tmp_path), encoder, **layout)
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "tokens-unfinished.arrows").write_bytes(b"\xff\xff")
    sorted_rows = sorted(
        ROWS, key=lambda row: (id_sort_key(row), len((row[1] or "").encode()))
    )
    expected = [(doc_id, library_ids(text)) for doc_id, text in sorted_rows]

    actual = values(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
    assert [
        (doc_id, np.frombuffer(ids, encoder.dtype).tolist())
        for _, doc_id, ids in actual
    ] == expected
    assert [start for start, _, _ in actual] == list(
        accumulate((len(ids) for _, ids in expected[:-1]), initial=0)
    )

    dataset = TokenDataset(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    sequences = [dataset[index] for index in reversed(range(len(dataset)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {
        len(seq[name])
        for seq in sequences
        for name in ("input_ids", "attention_mask", "document_starts")
    } == {64}
    tokens = chain.from_iterable(
        seq["input_ids"].filter(seq["attention_mask"]).to_pylist() for seq in sequences
    )
    assert list(tokens) == [token for _, ids in expected for token in ids]
    assert sum(seq["document_starts"].true_count for seq in sequences) == len(ROWS)
    assert sum(seq["attention_mask"].false_count > 0 for seq in sequences) <= 3

    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(tmp_path), encoder)


def test_empty_input_returns_no_sequences(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert (
        read_token_files(spark, str(tmp_path)).isEmpty()
        and len(TokenDataset(str(tmp_path))) == 0
    )
    assert pack_sequences(
        encode_documents(documents(spark, []), encoder), encoder.dtype
    ).isEmpty()


@pytest.mark.parametrize(
    "length", [50, 100_000], ids=["many per range", "one over all ranges"]
)
def test_packing_matches_chunked_token_stream(spark, encoder, library_ids, length):
    encoded = sorted(
        ((doc_id, library_ids(text)) for doc_id, text in ROWS),
        key=lambda row: (id_sort_key(row), len(row[1])),
    )
    stream = [token for _, ids in encoded for token in ids]
    sequences_df = pack_sequences(
        encode_documents(documents(spark, ROWS), encoder),
        encoder.dtype,
        length,
        pad_id=9,
    )

    rows = values(sequences_df, "sequence_id", "n_tokens", "ids")
    assert [(sequence_id, n_tokens) for sequence_id, n_tokens, _ in rows] == [
        (offset // length, min(length, len(stream) - offset))
        for offset in range(0, len(stream), length)
    ]
    assert np.frombuffer(
        b"".join(ids for *_, ids in rows), "<u2"
    ).tolist() == stream + [9] * (-len(stream) % length)

    restored = []
    pieces = values(
        unpack_sequences(sequences_df, encoder.dtype),
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "ids",
    )
    for _, _, doc_id, start, ids in pieces:
        restored += [] if start else [(doc_id, [])]
        assert (doc_id, start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(np.frombuffer(ids, "<u2").tolist())
    assert restored == encoded


def test_final_sequence_with_power_of_two_length_is_not_padded(spark):
    encoded_df = spark.createDataFrame(
        [(1, bytes(4 * 12)), (2, None), (3, b"")], "doc_id long, ids binary"
    )
    assert values(
        pack_sequences(encoded_df, np.dtype("<u4"), 8).selectExpr(
            "n_tokens", "length(ids) div 4"
        )
    ) == [(4, 4), (8, 8)]


def test_queries_match_reference_tokenizer_on_sample_data(
    spark, sample_dir, library_ids
):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    token_ids = {doc_id: library_ids(text) for doc_id, text in rows}
    offsets = dict(zip(token_ids, accumulate(map(len, token_ids.values()), initial=0)))
    stored_df = queries.stored_token_ids(spark, sample_dir)
    assert values(stored_df) == [
        (doc_id, offsets[doc_id], len(token_ids[doc_id]), checksum(token_ids[doc_id]))
        for doc_id in token_ids
    ]

    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (
            1024 * piece.sequence_id + piece.offset
            == offsets[piece.doc_id] + piece.start
        )
        assert (
            piece.doc_tokens == len(token_ids[piece.doc_id])
            and piece.offset + piece.length <= 1024
        )
