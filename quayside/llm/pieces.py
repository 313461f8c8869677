"""SentencePiece encoding (using shared-prefix Viterbi) and decoding.

Each task collects the distinct words in its texts, prefixed with the word boundary marker. Processing them in sorted
order is a depth-first traversal of their trie, and the forward pass keeps one entry per node on the current path.
Only the characters after a word's common prefix with the previous word need to be processed.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so maximizing their
sum would not reproduce the training segmentation. For BPE, the pass only allows transitions between pieces that
would remain unmerged, which leaves exactly one valid path. Both model types produce the same ids as the library.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.batches import (
    WorkerCachedModel,
    flatten,
    lengths_to_offsets,
    split_batches,
    unflatten,
)
from quayside.llm.tokens import CachedWordEncoder, read_model_file, sanitize_texts

# SentencePiece constants: the word boundary marker, unknown character handling, and model protobuf field numbers.
_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_TRAINER_SPEC, _MODEL_TYPE, _USER_SYMBOLS = 2, 3, 31
_UNIGRAM, _BPE = 1, 2

_STEP_CACHE_SIZE = 1 << 18
_DECODE_BATCH_SIZE = 1_000

# State per trie node: the best path's score, its last piece and that piece's ids, and the longest suffix that is a
# prefix of some piece.
_Node = tuple[float, str, bytes, str]


class PieceModel:
    """A tokenizer built from a SentencePiece model file. Internally, the word boundary marker is a plain space."""

    def __init__(self, source: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=source
        )
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_unknown(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                self._scores[piece], self._ids[piece] = (
                    processor.get_score(piece_id),
                    piece_id,
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefix = (
            " " if processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER) else ""
        )

        trainer_spec = _fields(_fields(source)[_TRAINER_SPEC])
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        spans_words = any(
            " " in piece.lstrip() or "\n" in piece.lstrip() for piece in self._ids
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or _USER_SYMBOLS in trainer_spec
            or spans_words
        ):
            raise ValueError(
                "expected a unigram or BPE model without user symbols, whose pieces stay within words"
            )
        self._merges = model_type == _BPE
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self._steps = lru_cache(_STEP_CACHE_SIZE)(self._pieces_ending)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)
        self._memo = CachedWordEncoder(self.segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._processor.normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = self._memo.encode(pa.array(normalized, pa.large_string()))
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._processor.unk_id(),
        )
        data, offsets = flatten(self._surfaces.take(flat_ids))
        joined = unflatten(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._prefix)
                for text in joined
            ],
            pa.string(),
        )

    def segment(self, words: list[bytes]) -> list[bytes]:
        """Return the piece ids of each marker-prefixed word, packed as little-endian 32-bit integers."""
        ids_by_word = {}
        path: list[_Node] = [(0.0, "", b"", "")]
        previous = ""
        for word_bytes in sorted(words):
            word, prefix_length = word_bytes.decode(), 0
            for current_char, previous_char in zip(word, previous):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for character in word[prefix_length:]:
                path.append(self._advance(path, character))
            ids_by_word[word_bytes], previous = _backtrack(path), word
        return [ids_by_word[word] for word in words]

    def _advance(self, path: list[_Node], character: str) -> _Node:
        suffix, transitions = self._steps(path[-1][3] + character)
        best = None
        for piece, score, ids in transitions:
            path_score, last_piece, _, _ = path[-len(piece)]
            if self._merges:
                if self._may_follow(last_piece, piece):
                    return path_score + score, piece, ids, suffix
            elif best is None or path_score + score > best[0]:
                best = path_score + score, piece, ids, suffix
        return best

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[str, float, bytes]]]:
        """Return the longest suffix of `text` that prefixes a piece, and the pieces `text` ends with, longest first."""
        suffixes = [
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self._beginnings
        ]
        transitions = [
            (piece, self._scores[piece], [self._ids[piece]])
            for piece in suffixes
            if piece in self._ids
        ]
        if text[-1] not in self._ids:
            byte_fallback_ids = [
                self._byte_ids[byte]
                for byte in text[-1].encode()
                if byte in self._byte_ids
            ]
            transitions.append(
                (
                    text[-1],
                    self._unknown_score,
                    byte_fallback_ids or [self._processor.unk_id()],
                )
            )
        return suffixes[0], [
            (piece, score, np.array(ids, "<i4").tobytes())
            for piece, score, ids in transitions
        ]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether running BPE on `left + right` yields these two pieces. `left` is empty at a word's start."""
        symbols = list(left + right)
        while merges := [
            (self._scores[pair], -index)
            for index, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in self._ids
        ]:
            index = -max(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _backtrack(path: list[_Node]) -> bytes:
    ids, depth = [], len(path) - 1
    while depth:
        _, piece, piece_ids, _ = path[depth]
        ids.append(piece_ids)
        depth -= len(piece)
    return b"".join(reversed(ids))


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse the last value of each protobuf field. Needed because the library does not expose the model type."""
    pos, fields = 0, {}

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields


def load_piece_model(spark: SparkSession, path: str | None = None) -> WorkerCachedModel:
    """Send a model file to the executors, by default piece_bpe_32k.model from the folder that TOKENIZER_DIR names."""
    return WorkerCachedModel(
        spark, read_model_file(path, "piece_bpe_32k.model"), PieceModel
    )


def encode_pieces(documents: DataFrame, model: WorkerCachedModel) -> DataFrame:
    """Tokenize the full `text` of every row, including duplicates, and return `doc_id`, `ids` and `lossless`.

    `lossless` is true if the ids round-trip to the original text. It is false when model normalization changes the
    text, as it always does for a literal word boundary marker. Null or empty text produces no ids. An out-of-vocabulary
    character uses byte fallback, or a single unknown id if the model has no byte pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids = model.get().encode(batch["text"])
            lossless = pc.equal(model.get().decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    return sanitize_texts(documents).mapInArrow(
        encode, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model: WorkerCachedModel) -> DataFrame:
    """Decode the `ids` of every row and return `doc_id` and `text`.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids are
    treated as the unknown id, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": model.get().decode(chunk["ids"]),
                    }
                )

    return encoded.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode, "doc_id long, text string"
    )
