"""Query-planning utilities shared by the LLM data operators."""

import json
import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.runtime import snapshot

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size of the key sample used to compute range boundaries.
_KEYS_PER_RANGE = 20
_LEAST_KEYS = 100_000


def materialize(rows: DataFrame) -> DataFrame:
    """Take a `snapshot` and eagerly delete its shuffle files, so a long job only needs disk space for one step."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP, None)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return snapshot(rows)
    finally:
        # Writing the default back would make it look like an explicit user setting to later jobs.
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP)
        else:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame, size: int | None = None) -> int:
    """Return the number of tasks needed to process `size` bytes within the file scan partition size limit.

    The result is at least the number of shuffle partitions. Adaptive query execution cannot split explicitly assigned
    partitions, so their count must scale with the data. `size` defaults to the size of the source files of `rows`.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if size is None:
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_sizes = (
            leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
        )
        size = sum(
            leaf_size
            for leaf_size in leaf_sizes
            if leaf_size < conf.defaultSizeInBytes()
        )
    return max(
        shuffle_partitions(rows), math.ceil(size / conf.filesMaxPartitionBytes())
    )


def let(name: str, value: str, body: str) -> str:
    """Return Spark SQL that binds `name` to `value` in `body`. `value` is evaluated once, and only if reached."""
    return f"aggregate(array(), {value}, (same, unused) -> same, {name} -> {body})"


def range_partition_id(
    rows: DataFrame, key: str, size: str, num_partitions: int
) -> Column:
    """Assign each row to one of `num_partitions` ranges with similar row counts, ordered by `key` and then `size`.

    Both are integer Spark SQL expressions, and nulls sort first. Including `size` spreads a skewed key (null included)
    over multiple ranges. Boundaries come from a sample that scales with `num_partitions` rather than the row count and
    only affects balance. They are computed eagerly, so every pass and every task retry sees the same ranges.
    """
    fraction = min(
        1.0, max(_LEAST_KEYS, _KEYS_PER_RANGE * num_partitions) / max(rows.count(), 1)
    )
    sort_key = F.expr(f"struct(bigint({key}) AS key, bigint({size}) AS size)")
    # Computing sizes may require scanning the texts, so only do it when a single key fills a whole range.
    boundaries = _range_boundaries(
        rows.selectExpr(f"struct(bigint({key}) AS key) AS place").sample(
            fraction, seed=0
        ),
        num_partitions,
    )
    if any(lower == upper for lower, upper in pairwise(boundaries)):
        boundaries = _range_boundaries(
            rows.select(sort_key.alias("place")).sample(fraction, seed=0),
            num_partitions,
        )
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), "array<struct<key: long, size: long>>"
    )
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(num_partitions.bit_length())))
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), bisect)


def _range_boundaries(sample_df: DataFrame, num_partitions: int) -> list[dict]:
    """Split the sorted sample into `num_partitions` equal tiles and return the maximum `place` of all but the last."""
    tiled_df = with_sql_columns(
        sample_df, part=f"ntile({num_partitions}) OVER (ORDER BY place)"
    ).filter(f"part < {num_partitions}")
    return [
        row.last.asDict()
        for row in aggregate(tiled_df, ["part"], last="max(place)")
        .orderBy("part")
        .collect()
    ]


def prefix_sums(rows: DataFrame, key: str, size: str, tiebreaker: str) -> DataFrame:
    """Compute global prefix sums ordered by `key`, `size` and `tiebreaker`, with at most one key range per task.

    The first pass totals each range; the second adds the preceding ranges' totals to a running sum within each range.
    Adds `position` and `rank` (the total size and count of all preceding rows), `key_range` with its `range_start` and
    `range_end` offsets, and `total`. The result is partitioned by `key_range`. `rows` is scanned more than once.
    """
    num_partitions = task_count(rows)
    ranged_df = rows.withColumn(
        "key_range", range_partition_id(rows, key, size, num_partitions)
    )

    def exclusive_sum(window: Window, value: Column) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    across_ranges = Window.orderBy("key_range")
    # One row per task, so small enough to broadcast.
    offsets_df = aggregate(
        ranged_df, ["key_range"], range_size=f"sum({size})", range_rows="count(*)"
    ).select(
        "key_range",
        exclusive_sum(across_ranges, F.col("range_size")).alias("range_start"),
        F.sum("range_size").over(across_ranges).alias("range_end"),
        exclusive_sum(across_ranges, F.col("range_rows")).alias("first_rank"),
        F.sum("range_size").over(Window.partitionBy()).alias("total"),
    )
    within_range = Window.partitionBy("key_range").orderBy(key, size, tiebreaker)
    return (
        ranged_df.repartitionById(num_partitions, "key_range")
        .withColumns(
            {
                "position": exclusive_sum(within_range, F.col(size)),
                "rank": F.row_number().over(within_range) - 1,
            }
        )
        .join(F.broadcast(offsets_df), "key_range", "left")
        .withColumns(
            {
                "position": F.expr("range_start + position"),
                "rank": F.expr("first_rank + rank"),
            }
        )
        .drop("first_rank")
    )
