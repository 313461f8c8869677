"""Distributed row numbering and running counts that avoid shuffling a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.runtime import snapshot

RANGE_ID_COLUMN = "slice_number"

Ordering = Sequence[Column | str]


def top_n_rows(rows: DataFrame, limit: int, ordering: Ordering) -> DataFrame:
    """Return the first `limit` rows with a leading `position` column. Each partition emits at most `limit` rows."""
    position = F.row_number().over(Window.orderBy(*ordering)).cast("long")
    return rows.orderBy(*ordering).limit(limit).select(position.alias("position"), "*")


def number_rows(
    rows: DataFrame,
    ordering: Ordering,
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Prepend consecutive 1-based row numbers, either globally or per `within` group."""
    partitioned = assign_range_ids(rows, [*within, *ordering])
    return count_preceding_rows(
        partitioned, within, ordering, earlier="true"
    ).selectExpr(f"earlier + 1 AS {name}", *rows.columns)


def assign_range_ids(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Range-partition the rows and add a range id. Each range is about the size of a shuffle partition.

    Range boundaries are sampled, so the result is snapshotted to give all consumers the same boundaries.
    """
    return snapshot(
        rows.repartitionByRange(*ordering).withColumn(
            RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def count_preceding_rows(
    partitioned: DataFrame, within: Sequence[str], ordering: Ordering, **conditions: str
) -> DataFrame:
    """For each keyword, add a column counting the preceding rows in the same group that meet its SQL condition.

    `partitioned` is any subset of `assign_range_ids(rows, [*within, *ordering])`, with no nulls in `within`.
    Rows are counted within their range, then offset by the group's count in preceding ranges.
    """
    range_keys = [*within, RANGE_ID_COLUMN]
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_ranges = (
        Window.partitionBy(*within)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    offset_columns = {name: f"{name}_carried" for name in conditions}

    # Only the first group in a range can start in an earlier range, so there is at most one offset row per range.
    offsets = (
        aggregate(partitioned, range_keys, **count_exprs)
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_ranges).alias(offset_columns[name])
                for name in count_exprs
            ),
        )
        .dropna(subset=list(offset_columns.values()))
    )
    # One range per task: hash partitioning could send several ranges of a skewed group to the same task.
    repartitioned = partitioned.repartitionById(
        int(partitioned.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        RANGE_ID_COLUMN,
    )
    local_counts = repartitioned.withColumns(
        {name: F.expr(expr).over(preceding_rows) for name, expr in count_exprs.items()}
    )
    total_exprs = {
        name: f"{name} + coalesce({offset_columns[name]}, 0)" for name in count_exprs
    }
    return with_sql_columns(
        local_counts.join(F.broadcast(offsets), range_keys, "left"), **total_exprs
    ).drop(*offset_columns.values())
