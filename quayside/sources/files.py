"""File system operations that the DataFrame API does not provide.

The driver uses Hadoop's FileSystem API, so it resolves paths as Spark does. Python tasks have no JVM access and use Arrow.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "365000d"

_ENTRY_SCHEMA = "path string, size_bytes long"
_ENTRIES_PER_BATCH = 10_000


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its URI scheme, so that it resolves the same way on every node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the non-hidden subfolders. Intended for small listings only."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    names = (
        entry.getPath().getName()
        for entry in filesystem.listStatus(path)
        if entry.isDirectory()
    )
    return sorted(filter(_is_visible, names))


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


class ManagedFolder:
    """A folder that this object creates and can therefore safely delete. Raises FileExistsError if it already exists."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._filesystem, self._path = _resolve_hadoop_path(spark, location)
        if self._filesystem.exists(self._path):
            raise FileExistsError(location)
        self._filesystem.mkdirs(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._filesystem.cancelDeleteOnExit(self._path)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raise FileExistsError if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    write_text_file(spark, temp_location, text)
    filesystem, path = _resolve_hadoop_path(spark, location)
    if filesystem.exists(path) or not filesystem.rename(
        _resolve_hadoop_path(spark, temp_location)[1], path
    ):
        raise FileExistsError(location)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return ""
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_arrow_path(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified location (see `qualify_path`)."""
    scheme, _, rest = location.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def list_files_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` and `size_bytes` of all non-hidden files under a folder, including empty ones that Spark skips.

    One task lists the top level. Its entries are then repartitioned so that subfolders are listed in parallel.
    """
    root_df = spark.sql(
        "SELECT :folder AS path, bigint(NULL) AS size_bytes",
        {"folder": qualify_path(spark, folder)},
    )
    entries_df = root_df.mapInArrow(partial(_expand_folders, False), _ENTRY_SCHEMA)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return entries_df.repartition(num_partitions, "path").mapInArrow(
        partial(_expand_folders, True), _ENTRY_SCHEMA
    )


def _expand_folders(
    deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row (null `size_bytes`) with its entries, recursively if `deep` is set."""

    def iter_entries(
        path: str, size_bytes: int | None, should_expand: bool = True
    ) -> Iterator[dict]:
        if size_bytes is not None or not should_expand:
            yield {"path": path, "size_bytes": size_bytes}
            return
        filesystem, folder = resolve_arrow_path(path)
        for entry in filesystem.get_file_info(pyarrow.fs.FileSelector(folder)):
            if _is_visible(entry.base_name):
                yield from iter_entries(
                    f"{path}/{entry.base_name}",
                    entry.size if entry.is_file else None,
                    deep,
                )

    for batch in batches:
        for chunk in batched(
            (entry for row in batch.to_pylist() for entry in iter_entries(**row)),
            _ENTRIES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def _is_visible(name: str) -> bool:
    return not (name.startswith((".", "_")) or name.endswith("._COPYING_"))
