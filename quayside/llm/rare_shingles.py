"""Prefix filtering: prune candidate pairs in a set similarity join without false negatives.

With shingles ordered by ascending frequency, two similar sets must have a common shingle in their prefixes (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A text with enough unique content has no shared
shingles in its prefix and is pruned.

The input sets overlap heavily by construction, so shingle counts are pre-aggregated per bundle of sets and then
shuffled as arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.functions.frames import with_sql_columns
from quayside.llm.batches import run_start_mask, lengths_to_offsets
from quayside.llm.plans import shuffle_partitions

_SHINGLES_PER_TASK = 1 << 20
_BITMAP_WORDS = 16
_COUNTS_SCHEMA = "bundle long, share long, shingles array<long>, counts array<long>"


def prefix_filter_buckets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return a row with `node`, `component` and the shingle as `bucket` for each shared shingle in a set's prefix.

    `reach` is the maximum `size` of a set that can still be `percent` similar if this is the first common shingle.
    `bitmap` is the input to `symmetric_difference_lower_bound`.
    """
    total_shingles = shingle_sets.selectExpr("sum(size(shingles))").first()[0] or 0
    num_tasks = max(
        total_shingles // _SHINGLES_PER_TASK + 1, shuffle_partitions(shingle_sets)
    )
    bundles = with_sql_columns(
        shingle_sets, bundle=f"pmod(xxhash64(node), {num_tasks})"
    ).groupBy("bundle")
    partial_counts = bundles.applyInArrow(
        lambda bundle: _count_shingles(bundle, num_tasks), _COUNTS_SCHEMA
    )
    global_counts = partial_counts.groupBy("share").applyInArrow(
        _sum_partial_counts, _COUNTS_SCHEMA
    )
    return bundles.cogroup(global_counts.groupBy("bundle")).applyInArrow(
        lambda bundle, counts: _prefix_shingles(bundle, counts, percent),
        "bucket long, node long, size long, reach long, component long, bitmap array<long>",
    )


def symmetric_difference_lower_bound(left_bitmap: str, right_bitmap: str) -> str:
    """Return Spark SQL for a lower bound on the size of two sets' symmetric difference, or 0 if a bitmap is null.

    Each shingle flips one bit of its set's bitmap, so shared ones cancel (Sandes et al., "Bitmap Filter", 2017).
    """
    popcounts = (
        f"bit_count({left_bitmap}[{word}] ^ {right_bitmap}[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return f"coalesce({' + '.join(popcounts)}, 0)"


def _count_shingles(bundle: pa.Table, num_partitions: int) -> pa.Table:
    """Count each shingle in the bundle, hash-partitioning the counts by `share` for independent aggregation."""
    shingles, counts = np.unique(
        _flatten_lists(bundle["shingles"])[0], return_counts=True
    )
    order = np.argsort(shingles % num_partitions)
    partition_starts = np.flatnonzero(run_start_mask(shingles[order] % num_partitions))
    offsets = np.append(partition_starts, len(shingles))
    return pa.table(
        {
            "bundle": pa.repeat(bundle["bundle"][0], len(partition_starts)),
            "share": shingles[order[partition_starts]] % num_partitions,
            "shingles": pa.ListArray.from_arrays(offsets, shingles[order]),
            "counts": pa.ListArray.from_arrays(offsets, counts[order]),
        }
    )


def _sum_partial_counts(share: pa.Table) -> pa.Table:
    """Replace each partial count with the shingle's total across all bundles."""
    (shingles, lengths), (counts, _) = _flatten_lists(
        share["shingles"]
    ), _flatten_lists(share["counts"])
    inverse = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
    return share.drop_columns("counts").append_column(
        "counts", pa.ListArray.from_arrays(lengths_to_offsets(lengths), totals)
    )


def _prefix_shingles(bundle: pa.Table, totals: pa.Table, percent: int) -> pa.Table:
    (shingles, sizes), (vocab, _), (counts, _) = map(
        _flatten_lists, (bundle["shingles"], totals["shingles"], totals["counts"])
    )
    vocab_order = np.argsort(vocab)
    counts = counts[vocab_order[np.searchsorted(vocab, shingles, sorter=vocab_order)]]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    frequency_order = np.lexsort((shingles, counts, set_indices))
    # The overlap of two sets is bounded by the number of shingles at or after their first common one.
    max_overlap = np.cumsum(sizes)[set_indices] - np.arange(len(shingles))
    is_candidate = (counts[frequency_order] > 1) & (
        100 * max_overlap >= percent * sizes[set_indices]
    )
    bitmaps = np.zeros((len(sizes), _BITMAP_WORDS), np.int64)
    np.bitwise_xor.at(
        bitmaps, (set_indices, (shingles >> 6) % _BITMAP_WORDS), 1 << (shingles & 63)
    )
    set_indices = set_indices[is_candidate]
    return pa.table(
        {
            "bucket": shingles[frequency_order[is_candidate]],
            "node": bundle["node"].take(set_indices),
            "size": sizes[set_indices],
            "reach": (100 + percent) * max_overlap[is_candidate] // percent
            - sizes[set_indices],
            "component": bundle["component"].take(set_indices),
            "bitmap": pa.ListArray.from_arrays(
                np.arange(len(set_indices) + 1) * _BITMAP_WORDS,
                bitmaps[set_indices].ravel(),
            ),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )
