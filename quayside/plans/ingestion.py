"""Jobs that ingest source workbooks and CSV exports into the bronze layer."""

import datetime
import logging

from pyspark.sql import DataFrame

from quayside.errors import DataQualityError
from quayside.functions.frames import aggregate, labelled, union_all
from quayside.plans.findings import report
from quayside.runtime import snapshot
from quayside.schemas import ORDER_LIST, SHEETS, Sheet
from quayside.sources import csv_exports, landing, workbooks
from quayside.sources.headers import OK, apply_header_contract, add_lineage_columns
from quayside.sources.inputs import BronzeTables
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_source_files(
    source_files: DataFrame,
    expected_files: DataFrame,
    folder: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Copy source files to the landing folder and return its manifest. Strict mode fails on a missing file."""
    log.info("landed %d files in %s", landing.land_files(source_files, folder), folder)
    manifest = snapshot(
        landing.build_landing_manifest(
            landing.list_files(source_files.sparkSession, folder), expected_files
        )
    )
    if missing_count := manifest.filter(f"status = '{landing.NOT_FOUND}'").count():
        log.warning("%d announced files are not in %s", missing_count, folder)
        if strict:
            raise DataQualityError({landing.NOT_FOUND: missing_count})
    return manifest


def load_workbooks(
    folder: str, warehouse: Warehouse, *, strict: bool = False
) -> dict[str, int]:
    """Overwrite the seven bronze tables with the sheets of all workbooks in the landing folder.

    A file with an error in any sheet is recorded and rejected entirely. In strict mode it fails the load.
    """
    decoded = snapshot(
        workbooks.decode_workbooks(landing.read_files(warehouse.spark, folder))
    )
    report(
        warehouse,
        {"rejected_workbooks": workbooks.find_header_errors(decoded)},
        stop=strict,
    )

    rejected_workbooks = warehouse.read("quality.rejected_workbooks")
    ingested_at = datetime.datetime.now(datetime.UTC)
    tables = {
        sheet: workbooks.extract_table_rows(decoded, rejected_workbooks, sheet).drop(
            "file_name", "row_number"
        )
        for sheet in SHEETS
    }
    return warehouse.overwrite_all(
        {
            f"bronze.{sheet.table}": add_lineage_columns(df, ingested_at)
            for sheet, df in tables.items()
        }
    )


def load_csv_exports(
    folder: str,
    warehouse: Warehouse,
    sheet: Sheet = ORDER_LIST,
    *,
    strict: bool = False,
    part_bytes: int = csv_exports.PART_BYTES,
) -> int:
    """Overwrite one bronze table with the CSV files under `folder`.

    Rejects are recorded with a reason: files that are empty, corrupt or have a mismatched header, and rows with
    the wrong number of fields. In strict mode any reject fails the load.
    """
    file_splits = snapshot(
        csv_exports.inspect_parts(warehouse.spark, folder, part_bytes)
    )
    file_audit = snapshot(csv_exports.audit_files(file_splits, sheet))
    records = snapshot(csv_exports.read_table_rows(file_splits, file_audit, sheet))
    malformed_records = records.filter("ragged_record IS NOT NULL")
    findings = {
        f"rejected_{sheet.table}_exports": file_audit.filter(f"status != '{OK}'"),
        f"rejected_{sheet.table}_export_rows": malformed_records.selectExpr(
            "source_file_path",
            "'WRONG_CELL_COUNT' AS status",
            "ragged_record AS record",
        ),
    }
    report(warehouse, findings, stop=strict)
    valid_records = records.filter("ragged_record IS NULL").drop("ragged_record")
    return warehouse.overwrite(
        f"bronze.{sheet.table}",
        add_lineage_columns(valid_records, datetime.datetime.now(datetime.UTC)),
    )


def load_extracts(
    folder: str,
    warehouse: Warehouse,
    sheet: Sheet = ORDER_LIST,
    file_format: str = "parquet",
) -> int:
    """Overwrite one bronze table with Parquet or ORC files whose columns match the sheet's headers, in order."""
    raw_records = apply_header_contract(
        warehouse.spark.read.load(folder, file_format, mergeSchema=True), sheet
    )
    string_records = raw_records.selectExpr(
        *(f"string({column}) AS {column}" for column in raw_records.columns)
    )
    return warehouse.overwrite(
        f"bronze.{sheet.table}",
        add_lineage_columns(string_records, datetime.datetime.now(datetime.UTC)),
    )


def read_stored_bronze(warehouse: Warehouse) -> BronzeTables:
    """Return the warehouse's stored bronze tables as input for a refresh."""
    return BronzeTables(lambda table: warehouse.read(f"bronze.{table}"))


def bronze_profile(warehouse: Warehouse) -> DataFrame:
    """Return row, source file, null cell and character counts for each bronze table."""

    def profile_table(sheet: Sheet) -> DataFrame:
        return aggregate(
            warehouse.read(f"bronze.{sheet.table}"),
            [],
            row_count="count(*)",
            file_count="count(DISTINCT source_file_path)",
            null_cell_count=" + ".join(
                f"count_if({column} IS NULL)" for column in sheet.bronze_columns
            ),
            character_count=" + ".join(
                f"coalesce(sum(length({column})), 0)" for column in sheet.bronze_columns
            ),
        )

    return union_all(
        labelled(profile_table(sheet), table_name=sheet.table) for sheet in SHEETS
    )
