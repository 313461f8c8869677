"""Ingestion of source files into the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import ingestion
from quayside.runtime import create_scratch_folder
from quayside.sources import landing, workbooks
from quayside.sources.inputs import read_announcements, read_deliveries
from quayside.sources.warehouse import Warehouse


def land_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the source files to the landing zone and report which are present, unexpected or missing."""
    source_files_df = read_deliveries(spark, folder)
    manifest_df = read_announcements(spark, folder)
    return ingestion.land_source_files(
        source_files_df, manifest_df, create_scratch_folder(spark, "landing")
    )


def landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load all valid workbooks into the seven bronze tables and profile the output."""
    warehouse = Warehouse.temporary(spark)
    landing.land_files(read_deliveries(spark, folder), warehouse.folder("landing"))
    ingestion.load_workbooks(warehouse.folder("landing"), warehouse)
    return ingestion.bronze_profile(warehouse)


def read_workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of every sheet in the source workbooks, with cell values as strings."""
    return workbooks.extract_sheet_rows(
        workbooks.decode_workbooks(read_deliveries(spark, folder))
    )


def workbook_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each source file has the seven required sheets with exactly the expected headers."""
    return workbooks.audit_headers(
        workbooks.decode_workbooks(read_deliveries(spark, folder))
    )
