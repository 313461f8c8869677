"""Tests for scratch space location and cleanup, which must only remove folders created as scratch space."""

from threading import Barrier
from types import SimpleNamespace

import pytest

from quayside.runtime import (
    bucketed_snapshot,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    snapshot,
)
from quayside.sources import files
from quayside.sources.buckets import Buckets
from tests.support.compare import physical_plan


def test_snapshots_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in snapshot(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    # Stub session that reports a cluster master.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))


def test_scratch_scope_removes_only_its_own_folders_across_threads(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = run_concurrently(
            spark, {"in a thread": lambda: create_scratch_folder(spark, "test")}
        )
        scoped_folders["directly"] = create_scratch_folder(spark, "test")
        assert all(files.exists(spark, folder) for folder in scoped_folders.values())
    assert not any(files.exists(spark, folder) for folder in scoped_folders.values())
    assert files.exists(spark, unscoped_folder)


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_owner(value):
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    owners = run_concurrently(
        spark,
        {"a": lambda: set_and_get_owner("a"), "b": lambda: set_and_get_owner("b")},
    )
    assert owners == {"a": "a", "b": "b"}


def test_bucketed_snapshots_join_without_shuffle_and_leave_no_catalog_table(spark):
    left_df, right_df = (
        bucketed_snapshot(spark.range(row_count), Buckets("id", 3))
        for row_count in (100, 50)
    )
    joined_df = left_df.join(right_df.hint("merge"), "id")
    assert "Exchange" not in physical_plan(joined_df)
    assert joined_df.count() == 50
    assert len(left_df.inputFiles()) == 3
    assert not [
        table for table in spark.catalog.listTables() if "snapshot" in table.name
    ]
