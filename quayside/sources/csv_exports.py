"""Read exports that are too large for a workbook: UTF-8 CSV files (RFC 4180) with a header line.

Lines may end in LF, CRLF or CR, and blank lines are skipped. An unquoted empty field is null and a quoted one is an
empty string. Spark's CSV reader can neither split a file with multiline fields nor detect an unclosed quote, so this
module splits files into parts (byte ranges). One pass validates the parts and counts quotes, and a second parses them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.schemas import Sheet
from quayside.sources import csv_parts, files
from quayside.sources.headers import (
    HEADER_MISMATCH,
    OK,
    expected_headers_sql,
    first_mismatch_sql,
)

PART_BYTES = 128 << 20

_PARTS_SCHEMA = pa.schema(
    {
        "source_file_path": pa.string(),
        "size_bytes": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "actual_headers": pa.list_(pa.string()),
        "quotes": pa.int64(),
        "is_misquoted": pa.list_(pa.bool_()),
        "is_utf8": pa.bool_(),
        "is_readable": pa.bool_(),
    }
)


def inspect_parts(
    spark: SparkSession, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per part of each file under `folder`, with the metadata for `audit_files` and `read_table_rows`."""
    is_compressed_sql = " OR ".join(
        f"endswith(path, '{extension}')"
        for extension in csv_parts.COMPRESSED_EXTENSIONS
    )
    files_df = with_sql_columns(
        files.list_files_recursively(spark, folder),
        last=f"if({is_compressed_sql}, 0, greatest(size_bytes - 1, 0))",
    )
    parts_df = with_sql_columns(
        files_df, start=f"explode(sequence(0L, last, {part_bytes}L))"
    ).selectExpr(
        "path AS source_file_path",
        "size_bytes",
        "start",
        f"if(start + {part_bytes} <= last, start + {part_bytes}, NULL) AS end",
    )
    inspected_df = _repartition_parts(parts_df).mapInArrow(
        _inspect_batches, from_arrow_schema(_PARTS_SCHEMA)
    )
    return with_sql_columns(
        inspected_df,
        earlier_quotes="sum(quotes) OVER (PARTITION BY source_file_path ORDER BY start) - quotes",
    )


def audit_files(parts_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return each file's status: OK if it can be loaded as `sheet`, otherwise the reason the whole file is rejected."""
    file_summary_df = aggregate(
        parts_df,
        ["source_file_path", "size_bytes"],
        actual_headers="max(actual_headers)",
        is_readable="bool_and(is_readable)",
        is_utf8="bool_and(is_utf8)",
        is_misquoted="bool_or(is_misquoted[int(earlier_quotes % 2)]) OR sum(quotes) % 2 = 1",
    )
    status_sql = f"""
        CASE WHEN size_bytes = 0 THEN 'EMPTY_FILE'
             WHEN NOT is_readable OR actual_headers IS NULL THEN 'UNREADABLE'
             WHEN first_mismatch_position IS NOT NULL THEN '{HEADER_MISMATCH}'
             WHEN NOT is_utf8 THEN 'NOT_UTF8'
             WHEN is_misquoted THEN 'BROKEN_QUOTES'
             ELSE '{OK}' END
    """
    checked_df = with_sql_columns(
        file_summary_df,
        first_mismatch_position=first_mismatch_sql(
            "actual_headers", expected_headers_sql(sheet)
        ),
    )
    return checked_df.selectExpr(
        "source_file_path",
        f"{status_sql} AS status",
        "actual_headers",
        "first_mismatch_position",
    )


def read_table_rows(
    parts_df: DataFrame, audit_df: DataFrame, sheet: Sheet
) -> DataFrame:
    """Read all records from the files that passed the audit, as raw strings with bronze column names.

    A record with the wrong number of fields has null data columns and its raw text in `ragged_record`.
    """
    columns = sheet.bronze_columns
    schema = pa.schema(
        dict.fromkeys([*columns, "ragged_record", "source_file_path"], pa.string())
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, *range_args in (
            part.values() for batch in batches for part in batch.to_pylist()
        ):
            for parsed_table, ragged_records in csv_parts.read_records(
                path, *range_args, columns
            ):
                tables = [
                    parsed_table,
                    pa.table({"ragged_record": pa.array(ragged_records, pa.string())}),
                ]
                combined = pa.concat_tables(tables, promote_options="default")
                yield from combined.append_column(
                    "source_file_path", pa.repeat(path, len(combined))
                ).to_batches()

    valid_parts_df = parts_df.join(
        audit_df.where(f"status = '{OK}'"), "source_file_path", "left_semi"
    )
    ranges_df = _repartition_parts(
        valid_parts_df.select("source_file_path", "start", "end", "earlier_quotes")
    )
    return ranges_df.mapInArrow(read_partition, from_arrow_schema(schema))


def _repartition_parts(parts_df: DataFrame) -> DataFrame:
    """Repartition to a fixed count to prevent coalescing by size: each row is tiny but expensive to process."""
    num_partitions = int(parts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts_df.repartition(num_partitions, "source_file_path", "start")


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.to_pylist()
        for part in parts:
            path = part["source_file_path"]
            start = part["start"]
            part |= csv_parts.inspect_part(path, start, part["end"])
            part["actual_headers"] = None if start else csv_parts.read_header(path)
        yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)
