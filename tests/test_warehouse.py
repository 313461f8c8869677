"""Tests for warehouse tables and their views."""

import pytest

from quayside.errors import ColumnMismatchError, MissingTableError
from quayside.sources.buckets import Buckets
from quayside.sources.warehouse import Warehouse
from tests.support.compare import physical_plan, values


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_and_schema(spark, tmp_path, file_format):
    warehouse = Warehouse(spark, str(tmp_path), file_format=file_format)
    warehouse.overwrite("gold.t", spark.range(10).selectExpr("id", "'old' AS extra"))
    assert warehouse.overwrite("gold.t", spark.range(3)) == 3
    assert values(warehouse.census(["gold.t", "silver.absent"])) == [
        ("absent", False, None, None, None),
        ("t", True, 3, 3, ["id"]),
    ]
    with pytest.raises(MissingTableError, match="absent"):
        warehouse.census(["gold.t", "silver.absent"], strict=True)


def test_table_is_readable_without_catalog_entry(spark, warehouse):
    warehouse.overwrite(
        "gold.t",
        spark.range(4).selectExpr("id", "int(id % 2) AS half"),
        partition_by=["half"],
    )
    reopened = Warehouse(spark, warehouse.root, name=f"{warehouse.name}_reopened")
    assert not reopened.is_registered("gold.t")
    assert values(reopened.read("gold.t")) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_bucketing_is_recovered_without_catalog_entry(spark, warehouse):
    warehouse.overwrite("gold.t", spark.range(20), buckets=Buckets("id", 3))
    reopened_df = Warehouse(
        spark, warehouse.root, name=f"{warehouse.name}_reopened"
    ).read("gold.t")
    assert "Exchange" not in physical_plan(reopened_df.groupBy("id").count())
    assert values(reopened_df) == [(number,) for number in range(20)]


def test_empty_bucketed_table_preserves_columns(spark, warehouse):
    assert warehouse.overwrite("gold.t", spark.range(0), buckets=Buckets("id", 3)) == 0
    assert warehouse.read_folder("gold.t").columns == ["id"]


def test_warehouse_name_cannot_be_reused_with_different_root(
    spark, warehouse, tmp_path
):
    warehouse.overwrite("gold.t", spark.range(1))
    with pytest.raises(ValueError, match="another root"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.name).overwrite(
            "gold.t", spark.range(1)
        )


def test_overwrite_partition_rejects_unpartitioned_table(spark, warehouse):
    warehouse.overwrite("bronze.t", spark.range(1))
    with pytest.raises(ColumnMismatchError):
        warehouse.overwrite_partition("bronze.t", spark.range(1), "batch_id", 0)


@pytest.mark.parametrize(("codec", "suffix"), [(None, "zstd"), ("gzip", "gz")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, codec, suffix
):
    session = spark.newSession()
    if codec:
        session.conf.set("spark.sql.parquet.compression.codec", codec)
    warehouse = Warehouse(session, str(tmp_path))
    for table, buckets in {
        "gold.plain": None,
        "gold.bucketed": Buckets("id", 3),
    }.items():
        warehouse.overwrite(table, session.range(20), buckets=buckets)
        assert {path.split(".")[-2] for path in warehouse.read(table).inputFiles()} == {
            suffix
        }


def test_adjacent_duplicate_values_are_compressed(spark, tmp_path):
    costs_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "sqrt(id DIV 2) AS cost"
    )
    assert Warehouse(spark, str(tmp_path)).overwrite("gold.costs", costs_df) == 200_000
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000 * 8
    )
