"""Exact substring deduplication: remove every byte covered by a window that also occurs at another position.

Duplicates are adjacent in the corpus suffix array, which is built one bucket at a time and never fully materialized.
One row per suffix would be many times larger than the corpus, so suffixes are shuffled in segments:

1. Each window has an anchor (minimizer): the position with the lowest hash among its leading bytes. The bytes starting
   there form its bucket key. Identical windows share a bucket, as do runs of adjacent windows, which form a segment.
2. A bucket with a single anchor has no duplicates, and identical segments collapse into one variant marked as fully
   duplicated. Text is fetched only for buckets that need further comparison.
3. Tasks sort these buckets' suffixes with `suffix_sort`, one bounded block at a time, and compare adjacent suffixes.
4. A bucket that exceeds the block size is split recursively with longer keys, until the key is the entire window.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.frames import (
    aggregate,
    with_sql_columns,
    join_skewed,
    union_all,
)
from quayside.llm.batches import (
    run_start_mask,
    flatten,
    lengths_to_offsets,
    split_batches,
)
from quayside.llm.plans import let, materialize, task_count
from quayside.llm.suffix_sort import repeated_windows

WINDOW_BYTES = 400
BLOCK_BYTES = 2 << 20

_GRAM_BYTES = 8
# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 15
_NARROWING_FACTOR = 16

# Includes a content hash to distinguish rows with null or duplicate ids.
_SOURCE_KEY_EXPR = "struct(doc_id, xxhash64(text) AS content)"
_TEXT_BYTES_EXPR = "binary(coalesce(text, ''))"


def repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the duplicate `spans` and the remaining `kept` bytes for each row.

    A span is a maximal zero-based range [`start`, `end`) of UTF-8 bytes covered by `window`-byte substrings that also
    occur elsewhere in the corpus. Every occurrence is marked, including the first, and matches never cross document
    boundaries. Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows match
    each other. Each task sorts about `block_bytes` of text at a time; this setting does not affect the result.
    """
    df = _with_spans(
        documents, window, block_bytes, "doc_id", f"{_TEXT_BYTES_EXPR} AS bytes"
    )
    kept_sql = f"binary({_remove_spans_expr('spans')}) AS kept"
    return df.selectExpr(
        "doc_id", "bigint(length(bytes)) AS n_bytes", "spans", kept_sql
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove each row's `repeated_spans` from `text`, dropping rows whose text is removed entirely.

    Spans are expanded to character boundaries so the text remains valid UTF-8. Texts without spans, including null and
    empty ones, are unchanged.
    """
    df = with_sql_columns(
        _with_spans(documents, window, BLOCK_BYTES, "struct(*) AS row"),
        bytes="binary(row.text)",
    )

    def align_to_char_boundary(offset: str, direction: int) -> str:
        candidates = f"sequence({offset}, {offset} + {3 * direction})"
        is_boundary = "substring(whole, at + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        return f"coalesce(get(filter({candidates}, at -> {is_boundary}), 0), {offset})"

    start = align_to_char_boundary("span.start", -1)
    end = align_to_char_boundary("span.end", 1)
    aligned_spans = (
        f"transform(spans, span -> named_struct('start', {start}, 'end', {end}))"
    )
    text = F.expr(f"if(size(spans) = 0, row.text, {_remove_spans_expr(aligned_spans)})")
    deduped_df = df.select(
        "row", "spans", F.explode(F.array(text)).alias("text")
    ).filter("size(spans) = 0 OR text != ''")
    return deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_spans_expr(spans: str) -> str:
    """Return Spark SQL that removes `spans` from `bytes`. The `spans` expression may refer to `bytes` as `whole`."""
    gaps = """zip_with(
        concat(array(0), cuts.end), concat(cuts.start, array(length(whole))),
        (start, end) -> string(substring(whole, start + 1, end - start)))"""
    return let("whole", "bytes", let("cuts", spans, f"concat_ws('', {gaps})"))


def _with_spans(
    documents: DataFrame, window: int, block_bytes: int, *columns: str
) -> DataFrame:
    """Select `columns` and add each row's duplicate `spans` in ascending order."""
    if window < 1:
        raise ValueError("a window must hold a byte at least")
    texts = documents.selectExpr(
        f"{_SOURCE_KEY_EXPR} AS source", f"{_TEXT_BYTES_EXPR} AS bytes"
    )
    # A wider anchor search range (`reach`) gives fewer segments, but shorter bucket keys that collide more often.
    reach = max(1, min(2 * window // 3, window - _GRAM_BYTES + 1))
    spans = materialize(_merge(_find_repeats(texts, window, reach, block_bytes)))
    joined_df = documents.selectExpr(f"{_SOURCE_KEY_EXPR} AS source", *columns).join(
        spans, "source", "left"
    )
    return with_sql_columns(joined_df, spans="coalesce(spans, array())")


def _merge(pieces: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping intervals into sorted `spans` for each `source`."""
    window_spec = Window.partitionBy("source").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = pieces.withColumn("after_gap", F.col("start") > previous_max_end)
    numbered_df = flagged_df.withColumn(
        "number", F.count_if("after_gap").over(window_spec)
    )
    spans = aggregate(
        numbered_df, ["source", "number"], start="min(start)", end="max(end)"
    )
    return aggregate(
        spans, ["source"], spans="sort_array(collect_list(struct(start, end)))"
    )


def _find_repeats(
    texts: DataFrame, window: int, reach: int, block_bytes: int
) -> DataFrame:
    """Return intervals (`source`, `start`, `end`) that cover all duplicate windows in the `bytes` of `texts`."""
    segments = _shared_bucket_segments(texts, window, reach)
    variants = materialize(
        aggregate(
            segments,
            ["bucket", "digest", "length", "anchors"],
            copies="count(*)",
            example="min(struct(source, start))",
        )
        .selectExpr("*", "example.*")
        .drop("example")
    )
    buckets = aggregate(
        variants, ["bucket"], contested="sum(anchors) > 1", weight="sum(length)"
    ).filter("contested")
    # When the key is the entire window (reach = 1), a bucket has one distinct window and is never oversized.
    candidates = with_sql_columns(
        join_skewed(variants, buckets, ["bucket"]),
        oversized=f"weight > {block_bytes} AND {reach} > 1",
    )
    candidate_texts = materialize(_fetch_variant_bytes(candidates, texts))

    match_dfs = [
        variants.filter("copies > 1").selectExpr(
            "digest", "0 AS start", "length AS end"
        ),
        candidate_texts.filter("NOT oversized")
        .repartition(task_count(candidate_texts), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_sort_buckets, window, block_bytes),
            "digest binary, start int, end int",
        ),
    ]
    oversized_df = candidate_texts.filter("oversized").selectExpr(
        "digest AS source", "bytes"
    )
    if not oversized_df.isEmpty():
        oversized_matches = _find_repeats(
            oversized_df, window, max(1, reach // _NARROWING_FACTOR), block_bytes
        )
        match_dfs.append(oversized_matches.withColumnRenamed("source", "digest"))

    occurrences = segments.selectExpr("digest", "source", "start AS base")
    intervals = join_skewed(occurrences, union_all(match_dfs), ["digest"])
    return intervals.selectExpr("source", "base + start AS start", "base + end AS end")


def _shared_bucket_segments(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Return the segments in buckets that have more than one anchor."""
    source_type = texts.schema["source"].dataType.simpleString()
    schema = f"source {source_type}, start int, length int, anchors int, bucket long, digest binary"
    segments = materialize(
        texts.mapInArrow(partial(_segment_texts, window, reach), schema)
    )
    shared_buckets = (
        aggregate(segments, ["bucket"], total="sum(anchors)")
        .filter("total > 1")
        .select("bucket")
    )
    return materialize(join_skewed(segments, shared_buckets, ["bucket"], "left_semi"))


def _fetch_variant_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each variant's `bytes` from its representative occurrence, reading each text once."""
    slices_df = aggregate(
        variants,
        ["source"],
        wanted="collect_list(struct(bucket, digest, oversized, start, length))",
    )
    variant_sql = "struct(one.bucket, one.digest, one.oversized, substring(whole, one.start + 1, one.length))"
    extract_sql = let("whole", "bytes", f"transform(wanted, one -> {variant_sql})")
    return texts.join(slices_df, "source").selectExpr(
        f"inline({extract_sql}) AS (bucket, digest, oversized, bytes)"
    )


def _segment_texts(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(
        batches, "bytes", _SEGMENTS_PER_BATCH * min(reach, WINDOW_BYTES) // 2
    ):
        row_indices, chunks = [], []
        for row_index, text in enumerate(batch["bytes"].to_pylist()):
            for offset in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
                chunks.append(
                    _split_into_segments(
                        text[offset : offset + _WINDOW_BATCH_SIZE + window - 1],
                        offset,
                        window,
                        reach,
                    )
                )
                row_indices.append(row_index)
        if chunks:
            columns = {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
            source = batch["source"].take(
                np.repeat(row_indices, [len(chunk["start"]) for chunk in chunks])
            )
            int_columns = {
                name: pa.array(columns[name], pa.int32())
                for name in ("start", "length", "anchors")
            }
            yield pa.record_batch({"source": source} | columns | int_columns)


def _split_into_segments(
    text: bytes, base_offset: int, window: int, reach: int
) -> dict[str, np.ndarray]:
    """Split `text` into segments of consecutive windows that share a bucket."""
    anchors = _find_anchors(text, len(text) - window + 1, reach)
    run_starts = np.flatnonzero(run_start_mask(anchors))
    key_length = window - reach + 1
    key_hashes = [
        xxhash.xxh3_64_intdigest(text[pos : pos + key_length])
        for pos in anchors[run_starts].tolist()
    ]
    buckets = np.array(key_hashes, np.uint64).view(np.int64)
    # Periodic text has one anchor per period, all with the same key. They share a segment unless keys are full windows.
    first_runs = np.flatnonzero(run_start_mask(buckets) | (reach == 1))
    boundaries = [*run_starts[first_runs].tolist(), len(anchors)]
    segments = [
        text[start : next_start + window - 1]
        for start, next_start in zip(boundaries, boundaries[1:])
    ]
    return {
        "start": run_starts[first_runs] + base_offset,
        "length": np.fromiter(map(len, segments), np.int32),
        "anchors": np.concatenate([first_runs[1:], [len(buckets)]]) - first_runs,
        "bucket": buckets[first_runs],
        "digest": np.fromiter(map(xxhash.xxh3_128_digest, segments), object),
    }


def _find_anchors(text: bytes, windows: int, reach: int) -> np.ndarray:
    """Return the position of the lowest-hashing 8-byte gram among each window's first `reach`, leftmost on ties."""
    positions = np.arange(windows + reach - 1, dtype=np.uint32)
    if reach == 1:
        return positions
    # Pack the hash into the upper 32 bits and the position into the lower 32 bits.
    minima = np.ndarray(len(positions), "<u8", text, strides=1) * _HASH_MULTIPLIER
    minima.view("<u4")[::2] = positions
    width = 1
    while width < reach:
        step = min(width, reach - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _sort_buckets(
    window: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _regroup_into_blocks(batches, block_bytes):
        text, offsets = flatten(block["bytes"])
        counts = np.diff(offsets) - window + 1
        positions = np.arange(counts.sum()) + np.repeat(
            offsets[:-1] - lengths_to_offsets(counts)[:-1], counts
        )
        match_positions = repeated_windows(text, positions, window)
        row_indices = np.searchsorted(offsets, match_positions, side="right") - 1
        is_run_start = run_start_mask(
            match_positions - np.arange(len(match_positions))
        ) | run_start_mask(row_indices)
        starts = match_positions - offsets[row_indices]
        yield pa.record_batch(
            {
                "digest": block["digest"].take(row_indices[is_run_start]),
                "start": pa.array(starts[is_run_start], pa.int32()),
                "end": pa.array(starts[np.roll(is_run_start, -1)] + window, pa.int32()),
            }
        )


def _regroup_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks without splitting any bucket. The input must be sorted by bucket."""
    pending = []
    for batch in split_batches(batches, "bytes", block_bytes):
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = np.flatnonzero(run_start_mask(rows["bucket"].to_numpy()))[
            -1
        ]
        pending = [rows.slice(last_bucket_start)]
        if last_bucket_start:
            yield rows.slice(0, last_bucket_start)
    yield from pending
