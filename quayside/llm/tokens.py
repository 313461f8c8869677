"""Tokenize full texts, using a word cache to avoid re-encoding repeated words.

Token ids are passed between operators as binary values of little-endian unsigned integers, two bytes each if the
vocabulary fits. `numpy.frombuffer(value, encoder.dtype)` reads them without copying.
"""

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import (
    WorkerCachedModel,
    flatten,
    lengths_to_offsets,
    split_batches,
    unflatten,
)

# These limits cap each worker's cache at about 100 MB. Words that do not fit are re-encoded when they recur.
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_CALL = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def read_model_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under $TOKENIZER_DIR if no path is given."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


class CachedWordEncoder:
    """Encodes texts word by word with caching. Tokens must never span a word and its trailing whitespace."""

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning data and offsets in the same format as `flatten`."""
        data, offsets = flatten(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = unflatten(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded, word_offsets = flatten(
            pa.array(self._look_up(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        return encoded, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encodings) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode_words([words[index] for index in cache_misses]),
            strict=True,
        ):
            encodings[index] = ids
            # Frequent words tend to appear early, so nothing is evicted when the cache is full.
            if (
                len(self._known) < _WORD_CACHE_SIZE
                and len(words[index]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._known[words[index]] = ids
        return encodings


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed known to follow non-whitespace."""
    spaces = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    may_follow_whitespace = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], _MULTIBYTE_WHITESPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_whitespace]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ByteLevelEncoder:
    """Wraps a byte-level BPE `tokenizers` model for use in Spark tasks, appending an end-of-document id to each text.

    Token ids match those from the library's `encode(text, add_special_tokens=False)`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int = 0):
        model_bytes = read_model_file(path, "byte_bpe_50k.json")
        config = json.loads(model_bytes)
        if not _splits_at_words(config):
            raise ValueError(
                "expected a byte-level tokenizer that splits at words and leaves the text as it is"
            )
        added_ids = [token["id"] for token in config["added_tokens"]]
        max_id = max(end_id, *config["model"]["vocab"].values(), *added_ids)
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self.end_id = end_id
        dtype = self.dtype
        self._memo = WorkerCachedModel(
            spark, model_bytes, lambda data: _build_cached_encoder(data, dtype)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and text offsets (see `lengths_to_offsets`)."""
        data, byte_offsets = self._memo.get().encode(texts)
        offsets = byte_offsets // self.dtype.itemsize
        return np.insert(
            data.view(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _build_cached_encoder(model_bytes: bytes, dtype: np.dtype) -> CachedWordEncoder:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # The vocabulary represents each byte as one character; added tokens are plain text.
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode_words(words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the token ids by word using each token's byte length."""
        id_batches = (
            tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for word_batch in batched(map(bytes.decode, words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), dtype)
        boundaries = np.searchsorted(
            lengths_to_offsets(token_bytes[ids]),
            lengths_to_offsets(np.fromiter(map(len, words), np.int64)),
        )
        return unflatten(ids, boundaries).to_numpy(zero_copy_only=False).tolist()

    return CachedWordEncoder(encode_words)


def encode_documents(documents: DataFrame, encoder: ByteLevelEncoder) -> DataFrame:
    """Return each row's `doc_id` and the binary token `ids` of its full `text`. Null or empty text gives only `end_id`."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": unflatten(*encoder.encode(batch["text"])),
                }
            )

    return sanitize_texts(documents).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def ids_crc32(ids: Column | str, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of binary token ids as 32-bit integers, so the result is independent of storage width."""

    @F.arrow_udf("long")
    def checksums(values: pa.Array) -> pa.Array:
        data, offsets = flatten(values)
        id_arrays = (
            data[start:end].view(dtype).astype("<u4")
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(map(zlib.crc32, id_arrays), pa.int64())

    return checksums(ids)
