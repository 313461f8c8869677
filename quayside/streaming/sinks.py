"""Exactly-once streaming sinks for warehouse tables.

After a failure, Spark replays a micro-batch with the same batch ID. To keep writes idempotent, each batch
overwrites its own table partition and reads only the partitions of earlier batches.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.frames import with_sql_columns, top_row_per_key, join_skewed
from quayside.runtime import scratch_scope
from quayside.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"

# Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Run `write_batch` on every micro-batch, resuming from the warehouse's checkpoint for `name`.

    With a trigger `interval` such as '1 minute', the query keeps running; otherwise it processes available data and stops.
    Scratch tables are deleted after each batch. The state store is RocksDB unless the session configures another provider.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_and_clean_up)
    )
    # A query copies the session config on start, so the original config can be restored afterwards.
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_CONF[key])
    try:
        checkpoint_path = f"{warehouse.root}/_streams/{name}"
        return writer.start(
            queryName=f"{warehouse.name}_{name}", checkpointLocation=checkpoint_path
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per micro-batch."""

    warehouse: Warehouse
    table: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.warehouse.overwrite_partition(self.table, df, BATCH_ID_COLUMN, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than `before`."""
        df = self.warehouse.read(self.table)
        return (
            df if before is None else df.filter(f"{BATCH_ID_COLUMN} < {before}")
        ).drop(BATCH_ID_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        return (
            self.warehouse.read(self.table)
            .filter(f"{BATCH_ID_COLUMN} = {batch_id}")
            .drop(BATCH_ID_COLUMN)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key.

    Each batch writes only its upserts and deletes, so write cost does not grow with the table. Every `compact_every`
    batches, a compaction writes a full snapshot instead. Reads start from the latest compaction, so their cost does
    not grow with the age of the stream. Partitions more than two compactions old are dropped. `compact_every` must
    not change for the lifetime of a table. Files are sorted by the key column `cluster_by` to enable data skipping.
    """

    warehouse: Warehouse
    table: str
    keys: Sequence[str]
    compact_every: int = 50
    cluster_by: str | None = None

    def upsert(self, df: DataFrame, batch_id: int, delete_where: str = "false") -> None:
        """Upsert `df` by key. Keys whose row matches `delete_where` are deleted instead."""
        changes_df = with_sql_columns(df, is_deleted=delete_where).withColumn(
            BATCH_ID_COLUMN, F.lit(batch_id)
        )
        is_compacting = batch_id > 0 and batch_id % self.compact_every == 0
        if is_compacting:
            changes_df = self._merge(
                self._changes(before=batch_id).unionByName(changes_df)
            )
        if self.cluster_by:
            changes_df = changes_df.hint(
                "rebalance", self.cluster_by
            ).sortWithinPartitions(self.cluster_by)
        self.warehouse.overwrite_partition(
            self.table, changes_df.drop(BATCH_ID_COLUMN), BATCH_ID_COLUMN, batch_id
        )
        if is_compacting:
            # A replay of this batch needs the previous compaction, and a slow reader may still use the one before that.
            superseded = [
                batch
                for batch in self._batches()
                if batch < batch_id - 2 * self.compact_every
            ]
            self.warehouse.drop_partitions(self.table, BATCH_ID_COLUMN, superseded)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        within: Collection[object] | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state prior to the batch ID `before`.

        `within` filters on `cluster_by` values. `matching` holds a subset of the key columns and is applied as a semi join.
        """
        changes_df = self._changes(
            1 + max(self._batches()) if before is None else before
        )
        if within is not None:
            changes_df = changes_df.filter(F.col(self.cluster_by).isin(*within))
        if matching is not None:
            changes_df = join_skewed(
                changes_df, matching, matching.columns, "left_semi"
            )
        return self._merge(changes_df).drop("is_deleted", BATCH_ID_COLUMN)

    def _batches(self) -> list[int]:
        return [int(batch) for batch in self.warehouse.partition_values(self.table)]

    def _changes(self, before: int) -> DataFrame:
        last_batch_id = before - 1
        last_compaction_id = last_batch_id - last_batch_id % self.compact_every
        return self.warehouse.read(self.table).filter(
            F.col(BATCH_ID_COLUMN).between(last_compaction_id, last_batch_id)
        )

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return top_row_per_key(changes_df, self.keys, BATCH_ID_COLUMN).filter(
            "NOT is_deleted"
        )
