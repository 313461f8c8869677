"""Document shingling and circulant MinHash signatures.

Classic MinHash uses one permutation per signature coordinate. C-MinHash (Li and Li, 2022) uses only two: the first
permutes the set, and the second is circularly shifted by one position per coordinate. All coordinates of a shingle
are then contiguous in a single lookup table, and the estimator has lower variance than classic MinHash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from quayside.llm.batches import run_start_mask, lengths_to_offsets, split_batches

_SHINGLE_BATCH_SIZE = 256

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters for signatures of `bands` * `rows` coordinates, built from permutations of size `dimension`.

    Two sets with Jaccard similarity s match in no band with probability about (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 5e-7 at s = 0.8 and 1e-10 at s = 0.85.
    """

    bands: int = 48
    rows: int = 6
    dimension: int = 1 << 20
    seed: int = 0


class CirculantMinHash:
    """A C-MinHash hasher that uses the two permutations defined by an `LSHConfig`."""

    def __init__(self, lsh_config: LSHConfig):
        self._banding = lsh_config
        rng = np.random.default_rng(lsh_config.seed)
        self.scramble, self.shifted = (
            rng.permutation(lsh_config.dimension).astype(np.uint32) for _ in range(2)
        )
        signature_length = lsh_config.bands * lsh_config.rows
        # Row i holds the value of position i under every shift. The rows are overlapping views of one buffer.
        wrapped = np.resize(self.shifted, lsh_config.dimension + signature_length - 1)
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            wrapped, signature_length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.scramble[shingles % self._banding.dimension]
        minima = np.full(self._shifts.shape[1], self._banding.dimension, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=minima,
            )
        return minima

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit key per band for each shingle set."""
        bands = self._banding.bands
        rows = self._banding.rows
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            len(sets), bands, rows
        )
        keys = np.arange(1, bands + 1, dtype=np.uint64)
        for row in range(rows):
            keys = _mix_hashes(keys) + signatures[:, :, row]
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_words` words as sorted 64-bit hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words produces a
    single shingle, and a text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    text_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # ngrams[n] holds the hash of the n + 1 words starting at each position.
    ngrams = [word_hashes[encoded.indices.to_numpy()[is_word]]]
    for n in range(1, shingle_words):
        ngrams.append(_mix_hashes(ngrams[-1][:-1]) + ngrams[0][n:])

    sets = []
    for start, end in pairwise(text_offsets.tolist()):
        n = max(min(shingle_words, end - start) - 1, 0)
        shingles = np.sort(ngrams[n][start : end - n].view(np.int64))
        sets.append(shingles[run_start_mask(shingles)])
    return sets


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def compute_sketches(
    texts: DataFrame, shingle_words: int, lsh_config: LSHConfig
) -> DataFrame:
    """Compute `n_shingles`, a 128-bit `set_digest` and the LSH band keys (`bands`) for each `doc_id` and `text`."""

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = None
        for batch in split_batches(batches, "text"):
            minhash = minhash or CirculantMinHash(lsh_config)
            sets = shingle_sets(batch["text"], shingle_words)
            keys = minhash.band_keys(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * lsh_config.bands, keys.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_texts,
        "doc_id long, n_shingles long, set_digest binary, bands array<long>",
    )


def compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the full set of `shingles` for each `doc_id` and `text`."""

    def shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], shingle_words)
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets([len(hashes) for hashes in sets]),
                np.concatenate(sets),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_texts, "doc_id long, shingles array<long>")
