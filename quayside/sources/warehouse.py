"""Table storage with one directory and one catalog database per layer."""

import datetime
import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import ColumnMismatchError, MissingTableError
from quayside.functions.frames import aggregate, labelled, union_all
from quayside.runtime import run_concurrently, parquet_options, create_scratch_folder
from quayside.sources import files
from quayside.sources.buckets import Buckets
from quayside.sources.publications import PublicationLog

log = logging.getLogger(__name__)

_RUNS_FOLDER = "_runs"


class Warehouse:
    """Manages the tables under a root directory, each addressed as 'layer.table'.

    'gold.dim_date' is stored in `<root>/gold/dim_date` and registered as `<name>_gold.dim_date`. By default, `name`
    is derived from the root, so warehouses in one session never collide. Storage is the source of truth: a table
    whose catalog entry is missing or has a stale location is re-registered on the next read.

    To replace several tables atomically, write them to a `draft` and `publish` it. These tables stay in the draft's
    directory, `<root>/_runs/<run>`, and the latest log entry in `<root>/_publications` maps each table to its run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = (
            name or f"quayside_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.file_format = file_format
        self._database_root = self.root
        self._fallback: Warehouse | None = None
        self._publications: PublicationLog | None = PublicationLog(
            spark, f"{self.root}/_publications"
        )
        self._checked_layers: set[str] = set()
        self._registered_folders: dict[str, str] = {}
        self._made_partitions: dict[str, files.ManagedFolder] = {}
        self._table_locks: dict[str, threading.Lock] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def draft(self, run: str | None = None, *, inherit: bool = False) -> "Warehouse":
        """Create a staging warehouse hidden from this warehouse's readers, or reopen that of an earlier `run`.

        With `inherit`, reads of tables missing from the draft fall back to this warehouse.
        """
        run = (
            run
            or f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        draft = type(self)(
            self.spark,
            f"{self.root}/{_RUNS_FOLDER}/{run}",
            f"{self.name}_draft",
            self.file_format,
        )
        # All drafts share one set of databases, so that the catalog does not grow with every run.
        draft._database_root, draft._registered_folders = (
            f"{self.root}/_draft_databases",
            self._registered_folders,
        )
        draft._fallback, draft._publications = self if inherit else None, None
        files.make_folder(self.spark, draft.root)
        return draft

    @property
    def run(self) -> str:
        """The run ID used to reopen this draft. Only meaningful for drafts."""
        return self.root.rpartition("/")[2]

    def publish(self, draft: "Warehouse") -> None:
        """Atomically publish the tables in `draft` to this warehouse without moving or deleting files."""
        layers = files.list_subfolders(self.spark, draft.root)
        tables = [
            f"{layer}.{name}"
            for layer in layers
            for name in files.list_subfolders(self.spark, draft.folder(layer))
        ]
        draft.require(tables)
        self._publications.add(dict.fromkeys(tables, draft.run))
        registered = filter(self.is_registered, tables)
        run_concurrently(
            self.spark, {table: partial(self.register, table) for table in registered}
        )

    def is_published(self, run: str) -> bool:
        return run in self._publications.runs().values()

    def unpublished_runs(self) -> list[str]:
        """List the directories of superseded, failed and unfinished runs, oldest first, for retention cleanup."""
        runs_dir = f"{self.root}/{_RUNS_FOLDER}"
        runs = (
            files.list_subfolders(self.spark, runs_dir)
            if files.exists(self.spark, runs_dir)
            else []
        )
        return [f"{runs_dir}/{run}" for run in runs if not self.is_published(run)]

    def folder(self, table: str) -> str:
        """Return the directory that a table is read from."""
        own_folder = self._own_folder(table)
        if (
            self._fallback
            and not files.exists(self.spark, own_folder)
            and self._fallback.is_stored(table)
        ):
            return self._fallback.folder(table)
        return own_folder

    def _own_folder(self, table: str) -> str:
        run = self._publications and self._publications.runs().get(table)
        return "/".join(
            [self.root, *([_RUNS_FOLDER, run] if run else []), *table.split(".")]
        )

    def catalog_name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view, creating the layer's database if needed."""
        layer = table.partition(".")[0]
        if layer not in self._checked_layers:
            database = f"{self.name}_{layer}"
            location = f"{self._database_root}/{layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location!r}"
            )
            if (
                unquote(self.spark.catalog.getDatabase(database).locationUri)
                != location
            ):
                raise ValueError(
                    f"the database {database} belongs to another root than {self.root}"
                )
            self._checked_layers.add(layer)
        return f"{self.name}_{table}"

    def is_registered(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}_{table}")

    def is_stored(self, table: str) -> bool:
        """Return whether the table's last write completed."""
        return files.exists(self.spark, self._success_marker(table))

    def _success_marker(self, table: str) -> str:
        return f"{self.folder(table)}/_SUCCESS"

    def _bucket_note(self, table: str) -> str:
        """Return the path of the table's bucket spec file. The spec cannot be inferred from the data files."""
        return f"{self.folder(table)}/_buckets"

    def require(self, tables: Collection[str]) -> None:
        if missing := [table for table in tables if not self.is_stored(table)]:
            raise MissingTableError(
                f"missing or incomplete in {self.root}: {', '.join(missing)}"
            )

    def register(self, table: str) -> str:
        """Register a fully written table in the catalog if needed and return its catalog name."""
        self.require([table])
        name = self.catalog_name(table)
        with self._table_locks.setdefault(table, threading.Lock()):
            folder = self.folder(table)
            if not self.is_registered(table):
                self._register_folder(table, name)
            elif self._registered_folders.get(name) != folder:
                self._follow(table, name, folder)
            self._registered_folders[name] = folder
        return name

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _follow(self, table: str, name: str, folder: str) -> None:
        """Update a table's catalog location.

        The table stays queryable throughout, unless it is partitioned or its schema or bucket spec changed.
        """
        metadata = self._describe(name)
        location_variants = (metadata["location"], unquote(metadata["location"]))
        if folder not in (
            files.qualify_path(self.spark, location) for location in location_variants
        ):
            buckets = (
                Buckets(*metadata["bucket_columns"], metadata["num_buckets"]).clause
                if "num_buckets" in metadata
                else ""
            )
            if (
                "partition_columns" not in metadata
                and buckets
                == files.read_text_file(self.spark, self._bucket_note(table))
                and self.read_folder(table).dtypes == self.spark.table(name).dtypes
            ):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {folder!r}")
            else:
                self.spark.sql(f"DROP TABLE {name}")
                self._register_folder(table, name)
        self.spark.catalog.refreshTable(name)

    def _register_folder(self, table: str, name: str) -> None:
        folder = self.folder(table)
        if buckets := files.read_text_file(self.spark, self._bucket_note(table)):
            schema_ddl = self.read_folder(table).schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING {self.file_format} {buckets} LOCATION {folder!r}"
            )
            return
        self.spark.catalog.createTable(name, folder, self.file_format)
        # `listColumns` also reports partition columns, but triggers several Spark jobs.
        if "partition_columns" in self._describe(name):
            self.spark.catalog.recoverPartitions(name)

    def read(self, table: str) -> DataFrame:
        """Read a fully written table through the catalog."""
        return self.spark.table(self.register(table))

    def read_folder(self, table: str) -> DataFrame:
        """Read a table directly from its files, bypassing the catalog."""
        return self.spark.read.load(self.folder(table), self.file_format)

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> int:
        """Overwrite a table's data and schema, register it, and return the written table's row count.

        A table can be partitioned or bucketed, but not both.
        """
        if partition_by and buckets:
            raise ValueError(f"{table} cannot be both partitioned and bucketed")
        name = self.catalog_name(table)
        folder = self._own_folder(table)
        writer = buckets.writer(rows) if buckets else rows.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if self.file_format == "parquet":
            writer.options(**parquet_options(self.spark))
        writer.saveAsTable(
            name, self.file_format, "overwrite", list(partition_by) or None, path=folder
        )
        self._registered_folders[name] = folder
        row_count = self.spark.table(name).count()
        if buckets and row_count == 0:
            # Empty buckets produce no files, so path-based readers would be unable to infer the schema.
            return self.overwrite(table, rows.limit(0))
        if buckets:
            files.write_text_file(self.spark, self._bucket_note(table), buckets.clause)
        log.info("stored %s: %d rows", table, row_count)
        return row_count

    def overwrite_all(
        self,
        tables: Mapping[str, DataFrame],
        buckets: Mapping[str, Buckets] | None = None,
    ) -> dict[str, int]:
        """Overwrite independent tables concurrently. `buckets` maps each table to be bucketed to its bucket spec."""
        buckets = buckets or {}
        jobs = {
            name: partial(self.overwrite, name, rows, buckets=buckets.get(name))
            for name, rows in tables.items()
        }
        return run_concurrently(self.spark, jobs)

    def overwrite_partition(
        self, table: str, rows: DataFrame, column: str, value: object
    ) -> None:
        """Overwrite the partition `column`=`value` with `rows`, creating the table on the first write."""
        is_new = not self.is_stored(table)
        if not is_new and self.read(table).columns[-1] != column:
            raise ColumnMismatchError(f"{table} is not partitioned by {column}")
        partition_path = f"{self.folder(table)}/{column}={value}"
        if not files.exists(self.spark, partition_path):
            self._made_partitions[partition_path] = files.ManagedFolder(
                self.spark, partition_path
            )
        rows.write.save(partition_path, self.file_format, "overwrite")
        if is_new:
            files.write_text_file(self.spark, self._success_marker(table), "")
        self.spark.sql(
            f"ALTER TABLE {self.register(table)} ADD IF NOT EXISTS PARTITION ({column} = '{value}')"
        )

    def partition_values(self, table: str) -> list[str]:
        """Return the values of a table's single partition column as strings."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.register(table)}").collect()
        return [row.partition.partition("=")[2] for row in partitions]

    def drop_partitions(
        self, table: str, column: str, values: Collection[object]
    ) -> None:
        """Drop partitions from the table. Files are deleted only for partitions that this instance created."""
        if values:
            partition_specs = ", ".join(
                f"PARTITION ({column} = '{value}')" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.register(table)} DROP IF EXISTS {partition_specs}"
            )
        folder = self.folder(table)
        for value in values:
            if managed_folder := self._made_partitions.pop(
                f"{folder}/{column}={value}", None
            ):
                managed_folder.remove()

    def replace_partitions(
        self, table: str, rows: DataFrame, column: str, values: Collection[object]
    ) -> None:
        """Overwrite the partitions in `values` with `rows`, which must be a stored table or a snapshot.

        Other partitions are not touched. A dynamic overwrite skips partitions that get no rows, so those are
        overwritten with an empty file.
        """
        writer = rows.hint("rebalance", column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.folder(table), self.file_format, "overwrite", column)
        written_values = {
            row[column] for row in rows.select(column).distinct().collect()
        }
        for value in set(values) - written_values:
            self.overwrite_partition(table, rows.drop(column).limit(0), column, value)
        self.spark.catalog.recoverPartitions(self.register(table))

    def census(self, tables: Sequence[str], *, strict: bool = False) -> DataFrame:
        """Report each table's registration status, catalog and path-based row counts, and column names.

        `column_names` is null if the catalog schema differs from the file schema.
        """
        registered = [table for table in tables if self.is_registered(table)]
        if strict and (
            missing := [table for table in tables if table not in registered]
        ):
            raise MissingTableError(f"not registered: {', '.join(missing)}")

        def summarize(table: str) -> DataFrame:
            if table not in registered:
                return self.spark.sql(
                    "SELECT false, bigint(NULL), bigint(NULL), CAST(NULL AS ARRAY<STRING>)"
                )
            catalog_df = self.spark.table(self.catalog_name(table))
            folder_df = self.read_folder(table)
            tagged_df = union_all(
                [
                    catalog_df.selectExpr("1 AS by_name"),
                    folder_df.selectExpr("1 AS by_folder"),
                ]
            )
            columns = F.lit(
                catalog_df.columns if catalog_df.dtypes == folder_df.dtypes else None
            ).cast("array<string>")
            counts_df = aggregate(
                tagged_df,
                [],
                is_there="true",
                by_name="count(by_name)",
                by_folder="count(by_folder)",
            )
            return counts_df.select("*", columns)

        columns = ["table_exists", "rows_by_name", "rows_by_folder", "column_names"]
        return union_all(
            labelled(
                summarize(table).toDF(*columns), table_name=unqualified_name(table)
            )
            for table in tables
        )


def unqualified_name(table: str) -> str:
    """Return the table name without its layer prefix."""
    return table.partition(".")[2]
