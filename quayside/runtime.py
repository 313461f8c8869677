"""Utilities for scratch storage, lineage truncation and concurrent Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.buckets import Buckets
from quayside.sources.files import TemporaryFolder

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8
_DICTIONARY_BYTES = 64 << 10
_ROWS_PER_PAGE = 200_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scope_folders", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is deleted when its `scratch_scope` or the application ends."""
    folder = TemporaryFolder(
        spark,
        f"{_checkpoint_root(spark).rstrip('/')}/quayside-{label}-{uuid.uuid4().hex}",
    )
    if (scope := _scope_folders.get()) is not None:
        scope.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and snapshots created in this block on exit. They must not be read afterwards."""
    folders: list[TemporaryFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this block, unless the session already configures it.

    By default, shuffle files remain until driver garbage collection, so they accumulate on executors in long jobs.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, falling back to Zstandard, which compresses better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet write options that use large pages and limit dictionary encoding to low-cardinality columns.

    IDs and costs repeat only in nearby rows. The codec compresses such repeats unless dictionary encoding hides them.
    """
    return {
        "compression": parquet_codec(spark),
        "parquet.dictionary.page.size": str(_DICTIONARY_BYTES),
        "parquet.page.row.count.limit": str(_ROWS_PER_PAGE),
    }


def snapshot(
    rows: DataFrame, spark: SparkSession | None = None, *, compact: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet in a scratch folder and return a DataFrame that reads it back.

    The snapshot survives executor loss, supports column pruning and gives the planner accurate size statistics.
    Pass `spark` to read it in a different session, since a streaming query's session has adaptive execution disabled.
    Set `compact` to compress it like a warehouse table, trading time for disk space.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "snapshot")
    rows.write.options(**(parquet_options(spark) if compact else {})).parquet(
        folder, mode="append"
    )
    return spark.read.schema(rows.schema).parquet(folder)


def bucketed_snapshot(rows: DataFrame, buckets: Buckets) -> DataFrame:
    """Create a bucketed `snapshot` that can be joined and grouped on the bucket column without a shuffle."""
    spark = rows.sparkSession
    table_name = f"quayside_snapshot_{uuid.uuid4().hex}"
    folder = create_scratch_folder(spark, "snapshot")
    buckets.writer(rows).saveAsTable(
        table_name, "parquet", path=folder, **parquet_options(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata is only available from the catalog. Once resolved, the DataFrame needs only the files.
        spark.sql(f"DROP TABLE {table_name}")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def snapshot_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Snapshot independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, {name: partial(snapshot, df) for name, df in tables.items()}
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Each job inherits the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Call `inheritable_thread_target` per job: each call copies the local properties, which jobs must not share.
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
