"""Shared hash bucketing for stored tables, so that later jobs can reuse their partitioning."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

# Small enough for a task to sort all options for a bucket's orders in memory.
_ROWS_PER_BUCKET = 100_000
_SAMPLES_PER_BUCKET = 100


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec. Tables that share one can be joined and grouped on `column` without a shuffle.

    `has_hot_key` flags skew: a single source key fills a whole bucket and should be reduced before a shuffle.
    """

    column: str
    count: int
    has_hot_key: bool = False

    @classmethod
    def sized_for(cls, source_df: DataFrame, column: str) -> "Buckets":
        """Return a bucketing spec for tables derived from the stored table `source_df`, reading only `column`.

        A small source gets one bucket per core. For a large one the bucket count scales with the row count, keeping
        the rows per task bounded. If no job has run yet, call this on the session's own thread: on any other, Spark
        would size its codegen cache without the session's settings.
        """
        spark = source_df.sparkSession
        row_count = source_df.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        if row_count <= _ROWS_PER_BUCKET:
            return cls(column, parallelism)
        sampled_keys_df = (
            source_df.select(column)
            .dropna()
            .sample(_SAMPLES_PER_BUCKET / _ROWS_PER_BUCKET, seed=0)
        )
        hot_keys_df = (
            sampled_keys_df.groupBy(column)
            .count()
            .filter(f"count > {_SAMPLES_PER_BUCKET}")
        )
        return cls(
            column,
            parallelism * math.ceil(row_count / _ROWS_PER_BUCKET / parallelism),
            not hot_keys_df.isEmpty(),
        )

    @property
    def clause(self) -> str:
        """The bucketing clause for CREATE TABLE."""
        return f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Data already partitioned this way is not shuffled again."""
        return df.repartition(self.count, self.column)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a bucketed writer that uses one task, and therefore one file, per bucket."""
        return self.deal(df).write.bucketBy(self.count, self.column)
