"""Read the input tables from `<folder>/<table>.parquet` with explicit schemas."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import SHEETS

DELIVERY_SCHEMA = "file_name string, delivered_at timestamp, file_bytes binary"
ANNOUNCEMENT_SCHEMA = "file_name string, due_date date"

_BRONZE_SCHEMAS = {sheet.table: sheet.bronze_schema for sheet in SHEETS}


class BronzeTables(Mapping[str, DataFrame]):
    """The seven bronze tables by name, loaded lazily so that only those a job accesses need to exist."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def __iter__(self) -> Iterator[str]:
        return iter(_BRONZE_SCHEMAS)

    def __len__(self) -> int:
        return len(_BRONZE_SCHEMAS)


def read_bronze(spark: SparkSession, folder: str) -> BronzeTables:
    """Return the raw orders table and the six raw network tables."""
    return BronzeTables(
        lambda table: spark.read.schema(_BRONZE_SCHEMAS[table]).parquet(
            f"{folder}/{table}.parquet"
        )
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files that sites delivered, one per row."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{folder}/landing_files.parquet")


def read_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the list of files that sites are expected to deliver."""
    return spark.read.schema(ANNOUNCEMENT_SCHEMA).parquet(
        f"{folder}/expected_files.parquet"
    )
