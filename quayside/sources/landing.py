"""Store delivered files unmodified in the landing folder and reconcile them against the expected files.

Files are hash-partitioned by name into 4,096 subfolders, so that they can be listed and read in parallel.
"""

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate
from quayside.sources import files

NOT_FOUND = "LANDING_FILE_NOT_FOUND"

# Percent-encode (%XX) characters that are unsafe in Hadoop paths: separators, colons, control characters, and the
# prefixes and suffix that hide a file from Spark. A percent sign that looks like one of these escapes is also encoded.
_ESCAPE_PATTERN = "%(?:[01][0-9A-F]|2[5EF]|3A|5[CF])"
_NEEDS_ESCAPE = re.compile(
    rf"[\x00-\x1f/\\:]|^[._]|(?<=\._COPYING)_\Z|(?={_ESCAPE_PATTERN})%"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BYTES_PER_BATCH = 16 << 20
_WATCHED_FOLDER = "watched_folder"


def _encode_file_name(file_name: str) -> str:
    return _NEEDS_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", file_name)


def _hash_subfolder(file_name: str) -> str:
    return f"{zlib.crc32(file_name.encode()) % 4096:03x}"


def _decode_file_name(encoded_name: Column) -> Column:
    """Reverse `_encode_file_name`, preserving any other percent signs and all plus signs."""
    escaped_name = F.regexp_replace(encoded_name, f"(?!{_ESCAPE_PATTERN})%", "%25")
    return F.url_decode(F.regexp_replace(escaped_name, r"\+", "%2B"))


def land_files(deliveries_df: DataFrame, folder: str) -> int:
    """Write each row's `file_bytes` under its `file_name` and return the number of files.

    Executors write each file to a hidden temporary path and rename it once complete, so a lost executor leaves no
    visible partial file and a stream watching the folder never reads one. Reruns are idempotent.
    """
    folder = files.qualify_path(deliveries_df.sparkSession, folder)
    files.make_folder(deliveries_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_arrow_path(folder)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                subfolder = f"{root}/{_hash_subfolder(name)}"
                filesystem.create_dir(subfolder)
                temp_path = f"{subfolder}/.landing-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as target:
                    target.write(content.as_buffer())
                filesystem.move(temp_path, f"{subfolder}/{_encode_file_name(name)}")
            yield batch.select(["file_name"])

    return (
        deliveries_df.select("file_name", "file_bytes")
        .mapInArrow(write_partition, "file_name string")
        .count()
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name, path and size of every file under the folder, including empty ones that Spark's readers skip."""
    return files.list_files_recursively(spark, folder).select(
        *_file_identity_columns(F.col("path")), "size_bytes"
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under the folder as `file_name`, `source_file_path` and `file_bytes`, in the task that lists it."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for location in (
            location for batch in batches for location in batch["path"].to_pylist()
        ):
            filesystem, path = files.resolve_arrow_path(location)
            with filesystem.open_input_file(path) as source:
                buffer.append({"path": location, "content": source.read()})
            if (
                buffered_bytes := buffered_bytes + len(buffer[-1]["content"])
            ) >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return _as_deliveries(
        files.list_files_recursively(spark, folder).mapInArrow(
            read_partition, "path string, content binary"
        )
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000, **options
) -> DataFrame:
    """Stream arriving files of any age with the same schema as `read_files`. `options` are passed to Spark's file source.

    An empty file triggers a micro-batch but produces no row. Use `read_empty_watched_files` to get those files.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    default_options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": files.UNLIMITED_FILE_AGE,
        "recursiveFileLookup": True,
    }
    stream_df = _as_deliveries(reader.options(**default_options | options).load(folder))
    return stream_df.withMetadata("file_name", {_WATCHED_FOLDER: folder})


def read_empty_watched_files(stream_df: DataFrame) -> DataFrame | None:
    """Return the watched folder's empty files as of each evaluation, or None if the stream is not from `watch_files`."""
    if not (folder := stream_df.schema["file_name"].metadata.get(_WATCHED_FOLDER)):
        return None
    empty_files_df = list_files(stream_df.sparkSession, folder).filter("size_bytes = 0")
    return empty_files_df.selectExpr(
        "file_name", "source_file_path", "X'' AS file_bytes"
    )


def _as_deliveries(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        *_file_identity_columns(F.col("path")), F.col("content").alias("file_bytes")
    )


def _file_identity_columns(path: Column) -> list[Column]:
    return [
        _decode_file_name(F.substring_index(path, "/", -1)).alias("file_name"),
        path.alias("source_file_path"),
    ]


def build_landing_manifest(
    landed_df: DataFrame, announcements_df: DataFrame
) -> DataFrame:
    """Return one row per landed or expected file, with its status, size and earliest due date."""
    expected_df = aggregate(
        announcements_df,
        ["file_name"],
        due_date="min(due_date)",
        announcements="count(*)",
    )
    status_sql = f"""
        CASE WHEN size_bytes IS NULL THEN '{NOT_FOUND}'
             WHEN announcements IS NULL THEN 'UNEXPECTED'
             ELSE 'LANDED' END
    """
    joined_df = landed_df.join(expected_df, "file_name", "full")
    return joined_df.selectExpr(
        "file_name", f"{status_sql} AS status", "size_bytes", "due_date"
    )
