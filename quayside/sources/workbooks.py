"""Distributed parsing and validation of incoming workbooks.

Executors unzip the files, each within a single task because the format is not splittable. Header validation and
table mapping are DataFrame operations on the decoded rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.schemas import SHEETS, CellType, Sheet
from quayside.sources import xlsx
from quayside.sources.headers import (
    HEADER_MISMATCH,
    OK,
    expected_headers_sql,
    first_mismatch_sql,
)

_DATE_HEADERS = {
    field.header
    for sheet in SHEETS
    for field in sheet.fields
    if field.cell is CellType.DATE
}
_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "source_file_path": pa.string(),
        "sheet_name": pa.string(),
        "row_number": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode each file into rows of string cells, adding placeholder rows for the header audit.

    A sheet without headers gets an empty row 1, and an unreadable file gets one row with a null `sheet_name`.
    `source_file_path` defaults to `file_name` if the column is missing.
    """
    path_expr = (
        "source_file_path"
        if "source_file_path" in files_df.columns
        else "file_name AS source_file_path"
    )
    workbooks_df = files_df.selectExpr("file_name", path_expr, "file_bytes")
    # Decoding costs far more than shuffling the zipped bytes, so repartition if cores would otherwise sit idle.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if workbooks_df.rdd.getNumPartitions() < parallelism:
        workbooks_df = workbooks_df.repartition(parallelism, "file_name")
    return workbooks_df.mapInArrow(_decode_batches, from_arrow_schema(_DECODED_SCHEMA))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_row in zip(*batch.columns):
            yield from _decode_file(*(value.as_py() for value in file_row))


def _decode_file(name: str, path: str, content: bytes) -> Iterable[pa.RecordBatch]:
    """Decode one workbook into Arrow record batches.

    Corruption anywhere invalidates all of a file's rows, so batches are compressed and buffered until it is fully read.
    """

    def to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [[name] * len(rows), [path] * len(rows), *zip(*rows)], _DECODED_SCHEMA
        )

    buffer = pa.BufferOutputStream()
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    try:
        with pa.ipc.new_stream(
            buffer, _DECODED_SCHEMA, options=write_options
        ) as writer:
            for rows in batched(
                xlsx.iter_workbook_rows(content, _DATE_HEADERS), _ROWS_PER_BATCH
            ):
                writer.write_batch(to_record_batch(rows))
    except xlsx.UnreadableWorkbookError:
        return [to_record_batch([(None, 1, None)])]
    return pa.ipc.open_stream(buffer.getvalue())


def extract_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the non-empty rows, including headers, from every sheet of every readable workbook."""
    return decoded_df.where("array_size(cells) > 0").select(
        "file_name", "sheet_name", "row_number", "cells"
    )


def audit_headers(decoded_df: DataFrame) -> DataFrame:
    """Check that each required sheet exists with exactly the expected headers, returning seven rows per file."""
    headers_df = aggregate(
        decoded_df.where("row_number = 1"),
        ["file_name"],
        is_readable="count(sheet_name) > 0",
        **{
            sheet.table: f"max(cells) FILTER (WHERE sheet_name = '{sheet.name}')"
            for sheet in SHEETS
        },
    )
    stack_args = ", ".join(
        f"'{sheet.name}', {sheet.table}, {expected_headers_sql(sheet)}"
        for sheet in SHEETS
    )
    sheets_df = headers_df.selectExpr(
        "*",
        f"stack({len(SHEETS)}, {stack_args}) AS (sheet_name, actual_headers, expected)",
    )
    status_expr = f"""
        CASE WHEN NOT is_readable THEN 'UNREADABLE'
             WHEN actual_headers IS NULL THEN 'MISSING_SHEET'
             WHEN first_mismatch_position IS NOT NULL THEN '{HEADER_MISMATCH}'
             ELSE '{OK}' END
    """
    return with_sql_columns(
        sheets_df,
        first_mismatch_position=first_mismatch_sql("actual_headers", "expected"),
    ).selectExpr(
        "file_name",
        "sheet_name",
        f"{status_expr} AS status",
        "actual_headers",
        "first_mismatch_position",
    )


def find_header_errors(decoded_df: DataFrame) -> DataFrame:
    """Return the header audit rows that cause a file to be rejected."""
    return audit_headers(decoded_df).where(f"status != '{OK}'")


def extract_table_rows(
    decoded_df: DataFrame, errors_df: DataFrame, sheet: Sheet
) -> DataFrame:
    """Return a sheet's data rows with bronze column names, excluding files with an error in any sheet."""
    valid_df = decoded_df.where(f"sheet_name = '{sheet.name}' AND row_number > 1").join(
        errors_df, "file_name", "left_anti"
    )
    cell_exprs = (
        f"get(cells, {position}) AS {column}"
        for position, column in enumerate(sheet.bronze_columns)
    )
    return valid_df.selectExpr(
        "file_name", "row_number", *cell_exprs, "source_file_path"
    )
