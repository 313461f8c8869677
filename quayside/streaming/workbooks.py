"""Streaming ingestion of workbooks into the bronze tables."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.runtime import run_concurrently, snapshot
from quayside.schemas import SHEETS
from quayside.sources import landing, workbooks
from quayside.sources.headers import add_lineage_columns
from quayside.sources.warehouse import Warehouse
from quayside.streaming.sinks import AppendTable, start_stream


class WorkbookIngestSink:
    """Appends every accepted workbook to the seven bronze tables and records the rejected ones.

    Files are deduplicated by name, so redeliveries are ignored. Rows retain their `file_name` and `row_number`.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.bronze = {
            sheet.table: AppendTable(warehouse, f"bronze.{sheet.table}")
            for sheet in SHEETS
        }
        self.rejected = AppendTable(warehouse, "quality.rejected_workbooks")

    def start(
        self, files_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream with `file_name` and `file_bytes` columns."""
        new_files_df = files_df.dropDuplicates(["file_name"])
        write_batch = partial(
            self.load_batch, empty_files=landing.read_empty_watched_files(files_df)
        )
        return [
            start_stream(
                new_files_df,
                self.warehouse,
                "workbook_ingest",
                write_batch,
                interval=interval,
            )
        ]

    def load_batch(
        self, files_df: DataFrame, batch_id: int, empty_files: DataFrame | None = None
    ) -> None:
        """Load one micro-batch and reject any `empty_files` not already recorded by an earlier batch."""
        spark = self.warehouse.spark
        now = datetime.datetime.now(datetime.UTC)
        decoded_df = snapshot(workbooks.decode_workbooks(files_df), spark)
        errors_df = workbooks.find_header_errors(decoded_df)
        if empty_files is not None:
            if batch_id > 0:
                empty_files = empty_files.join(
                    self.rejected.read(before=batch_id), "file_name", "left_anti"
                )
            errors_df = errors_df.unionByName(
                workbooks.find_header_errors(
                    workbooks.decode_workbooks(snapshot(empty_files))
                )
            )
        errors_df = snapshot(errors_df)
        writes = {"rejected": partial(self.rejected.append, errors_df, batch_id)}
        for sheet in SHEETS:
            bronze_df = add_lineage_columns(
                workbooks.extract_table_rows(decoded_df, errors_df, sheet), now
            )
            writes[sheet.table] = partial(
                self.bronze[sheet.table].append, bronze_df, batch_id
            )
        run_concurrently(spark, writes)
