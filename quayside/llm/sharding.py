"""Split rows into contiguous shards of nearly equal byte size, using global prefix sums and only Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.llm.plans import prefix_sums


def line_bytes() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for the line terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame, num_shards: int = 16, size: Column | None = None
) -> DataFrame:
    """Add zero-based `shard` and `slot` (index within the shard) columns, replacing any with those names.

    Rows are ordered by `doc_id` and their cumulative size is split into `num_shards` equal ranges. Each row is assigned
    to the range containing its midpoint, so no shard deviates from the target size by more than the largest row. A row
    larger than the target can leave a shard empty. `size` defaults to `line_bytes`; null or values below 1 count as 1.

    Null ids sort first. Rows with duplicate ids and fully duplicate rows each get their own slot, smaller rows first.
    Identical texts are not co-located, so duplicates cannot skew shard sizes.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard at least")
    size = F.greatest(line_bytes() if size is None else size.cast("long"), F.lit(1))
    tiebreaker = F.xxhash64("text") if "text" in documents.columns else F.lit(0)
    sized_df = documents.select(
        "doc_id",
        size.alias("size"),
        tiebreaker.alias("tie"),
        F.struct("*").alias("row"),
    )
    sharded_df = with_sql_columns(
        prefix_sums(sized_df, "doc_id", "size", "tie"),
        shard=f"int(CAST(2 * position + size AS decimal(20)) * {num_shards} div (2 * total))",
    )
    # One row per shard, so small enough to broadcast.
    shard_starts = F.broadcast(aggregate(sharded_df, ["shard"], first_rank="min(rank)"))
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("rank - first_rank"))
    )
    return (
        sharded_df.join(shard_starts, "shard", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(documents: DataFrame, folder: str, num_shards: int = 16) -> None:
    """Write `assign_shards` output to a new folder as Parquet partitioned by `shard`, with many tasks per shard."""
    assign_shards(documents, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)
