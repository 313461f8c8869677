"""Tests for the staged refresh: output tables, resumption and failure conditions."""

from pathlib import Path

import pytest

from quayside import cli
from quayside.operators import orders, routing
from quayside.plans import catalog
from quayside.queries import sql
from quayside.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.tables import FIVE_ORDERS, write_tables


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash while writing the assignments table, leaving partial output."""

    def overwrite(self, table, rows, **layout):
        if table == catalog.ASSIGNMENTS:
            partial_writer = rows.limit(1).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            partial_writer.parquet(self.folder(table), mode="overwrite")
            raise InterruptedError
        return super().overwrite(table, rows, **layout)


def list_data_files(warehouse, tables):
    return {
        table: set(Path(warehouse.folder(table).removeprefix("file:")).glob("part-*"))
        for table in tables
    }


def test_cli_runs_stages_and_reports(spark, five_orders_dir, tmp_path):
    refresh_args = [
        "refresh",
        "--bronze",
        five_orders_dir,
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--stage",
    ]
    assert cli.main([*refresh_args, "current_orders"]) == 1
    assert (
        cli.main([*refresh_args, "silver_orders"])
        == cli.main([*refresh_args, "current_orders"])
        == 0
    )
    assert (
        cli.main(
            [
                "report",
                "dim_product",
                five_orders_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [("P1",)]
