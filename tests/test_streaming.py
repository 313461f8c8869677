"""Tests for streaming jobs with late data, corrections, restarts and replayed batches."""

import datetime
import os
import time
from pathlib import Path

import pytest

from quayside.plans.model import LiveModel
from quayside.schemas import SHEETS
from quayside.sources import landing
from quayside.streaming.sinks import UpsertTable
from quayside.streaming.workbooks import WorkbookIngestSink
from tests.support.compare import physical_plan, values
from tests.support.tables import FIVE_ORDERS, at, frame, make_bronze_dfs
from tests.support.workbooks import make_deliveries_df, make_sheet_grids, make_workbook


@pytest.fixture(scope="module")
def model(spark):
    return LiveModel(make_bronze_dfs(spark))


def delete_last_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(warehouse.root.removeprefix("file:")).glob(
        "_streams/*/commits"
    ):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_upsert_table_reads_from_latest_compaction_onward(spark, warehouse):
    table, expected = (
        UpsertTable(warehouse, "live.stock", ["item"], compact_every=2),
        {},
    )
    batches = [
        {"a": 1, "b": 1},
        {"b": None, "c": 1},
        {"a": 2, "d": 1},
        {"c": None},
        {},
        {"b": 2},
    ]
    for batch_id, changes in enumerate(batches):
        batch_df = spark.createDataFrame(
            list(changes.items()), "item string, units int"
        )
        # Replay the batch that triggers compaction, as would happen after a crash.
        for _ in range(2 if batch_id == 2 else 1):
            table.upsert(batch_df, batch_id, delete_where="units IS NULL")
        expected = {
            item: units for item, units in (expected | changes).items() if units
        }
        assert dict(values(table.read())) == expected

    assert values(table.read(before=2)) == [("a", 1), ("c", 1)]
    assert values(warehouse.read("live.stock").filter("batch_id = 4"), "item") == [
        ("a",),
        ("d",),
    ]


def test_stream_ingests_workbooks_from_landing_folder(spark, warehouse):
    folder = warehouse.folder("landing")
    sink = WorkbookIngestSink(warehouse)
    landing.land_files(
        make_deliveries_df(spark, {"a [1].xlsx": make_workbook(make_sheet_grids())}),
        folder,
    )
    for query in sink.start(landing.watch_files(spark, folder)):
        query.awaitTermination()
    assert values(sink.bronze["vmi_customers"].read(), "file_name", "customer") == [
        ("a [1].xlsx", "C9")
    ]


def backdate(files):
    for file in files:
        os.utime(file, (time.time(), time.time() - 30 * 86_400))


def test_old_and_empty_workbooks_are_processed_exactly_once(spark, warehouse, tmp_path):
    folder = tmp_path / "landing"
    sink = WorkbookIngestSink(warehouse)
    content = make_workbook(make_sheet_grids())
    for incoming_files in (
        {"new.xlsx": content},
        {"empty.xlsx": b""},
        {"old.xlsx": content},
        {},
    ):
        landing.land_files(make_deliveries_df(spark, incoming_files), str(folder))
        backdate(folder.glob("*/old.xlsx"))
        for query in sink.start(landing.watch_files(spark, str(folder))):
            query.awaitTermination()
        assert sink.rejected.read().count() == (
            0 if "new.xlsx" in incoming_files else len(SHEETS)
        )
    assert values(sink.bronze["vmi_customers"].read(), "file_name") == [
        ("new.xlsx",),
        ("old.xlsx",),
    ]
    assert set(values(sink.rejected.read(), "file_name", "status")) == {
        ("empty.xlsx", "UNREADABLE")
    }


def test_upsert_table_expires_old_batches_and_supports_data_skipping(spark, warehouse):
    table = UpsertTable(
        warehouse, "live.loads", ["day", "id"], compact_every=1, cluster_by="day"
    )
    for batch_id in range(5):
        batch_df = spark.range(400_000 if batch_id == 4 else 10).selectExpr(
            "id % 20 AS day", "id"
        )
        table.upsert(batch_df, batch_id)
    folder = Path(warehouse.folder("live.loads").removeprefix("file:"))
    assert sorted(batch.name for batch in folder.glob("batch_id=*")) == [
        f"batch_id={number}" for number in (2, 3, 4)
    ]

    single_day_df = table.read(within=[7])
    assert (
        "EqualTo(day,7)" in physical_plan(single_day_df.select("day"))
        and single_day_df.count() == 20_000
    )
    scan_df = warehouse.read("live.loads").filter("day = 7")
    scan_df.collect()
    metrics = (
        scan_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    rows_read = metrics.apply("numOutputRows").value()
    assert rows_read < 100_000
