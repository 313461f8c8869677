"""Header validation and lineage columns shared by all bronze ingestion paths."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import ColumnMismatchError
from quayside.schemas import Sheet

OK = "OK"
HEADER_MISMATCH = "HEADER_MISMATCH"


def expected_headers_sql(sheet: Sheet) -> str:
    """Return the sheet's headers as a Spark SQL array expression."""
    return f"array({', '.join(repr(header) for header in sheet.headers)})"


def first_mismatch_sql(actual: str, expected: str) -> str:
    """Return Spark SQL for the 1-based position of the first different, missing or extra header (null if all match)."""
    return f"int(nullif(array_position(zip_with({actual}, {expected}, (a, e) -> a <=> e AND e IS NOT NULL), false), 0))"


def apply_header_contract(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Validate that the columns match the sheet's headers exactly and in order, then apply the bronze column names."""
    if raw_df.columns != sheet.headers:
        raise ColumnMismatchError(
            f"{sheet.name}: expected the headers {sheet.headers}, found {raw_df.columns}"
        )
    return raw_df.toDF(*sheet.bronze_columns)


def add_lineage_columns(df: DataFrame, loaded_at: datetime.datetime) -> DataFrame:
    """Add `ingestion_timestamp` and, if not already present, `source_file_path` from Spark's file metadata."""
    if "source_file_path" not in df.columns:
        df = df.withColumn("source_file_path", F.col("_metadata.file_path"))
    return df.withColumn("ingestion_timestamp", F.lit(loaded_at))
