"""Utilities for processing Arrow record batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES = 4 << 20


class WorkerCachedModel:
    """A model that each Python worker builds once from a broadcast model file and caches across tasks."""

    def __init__(
        self, spark: SparkSession, source: bytes, build: Callable[[bytes], Any]
    ):
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = build

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = _MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column` data plus one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        for start, end in runs((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch.slice(start, end - start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and every value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over `data`, split at `offsets` (in elements, not bytes)."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )
