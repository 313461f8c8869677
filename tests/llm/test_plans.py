"""Tests that task counts and range partitions scale with data size without affecting results."""

from itertools import accumulate

import pytest

from quayside.functions.frames import aggregate
from quayside.llm import plans
from quayside.llm.plans import materialize, prefix_sums, range_partition_id, task_count
from tests.support.compare import values


@pytest.fixture
def small_tasks(spark):
    """Return a session with a low partition size limit, so small inputs need many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_096)
    return session


def test_task_count_scales_with_known_input_size(small_tasks):
    unknown_size_df = small_tasks.createDataFrame([(1,)], "id long")
    assert task_count(unknown_size_df) == task_count(materialize(unknown_size_df)) == 8
    assert task_count(unknown_size_df, 100 * 4_096 + 1) == 101
    assert (
        task_count(
            materialize(small_tasks.range(10_000).selectExpr("xxhash64(id) AS id"))
        )
        >= 20
    )


@pytest.mark.parametrize("chosen", [None, "false", "true"])
def test_materialize_preserves_shuffle_cleanup_config(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if chosen:
        session.conf.set(config_key, chosen)
    materialize(session.range(3))
    assert session.conf.get(config_key, None) == chosen


def test_sampled_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(1_000_000).selectExpr("id * id AS key")
    partitioned_df = df.withColumn("number", range_partition_id(df, "key", "1", 10))
    ranges = values(
        aggregate(
            partitioned_df, ["number"], low="min(key)", high="max(key)", held="count(*)"
        )
    )
    assert [partition_id for partition_id, *_ in ranges] == list(range(10))
    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )
    assert all(90_000 < row_count < 110_000 for *_, row_count in ranges)


@pytest.mark.parametrize("hot", ["NULL", "7"])
def test_skewed_key_is_split_across_partitions_and_summed_in_order(spark, hot):
    df = spark.range(2_400).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key", "id + 1 AS size", "0 AS tie"
    )
    sums_df = materialize(prefix_sums(df, "key", "size", "tie"))
    assert values(sums_df.groupBy("key_range").count(), "count") == [(300,)] * 8
    sorted_rows = sums_df.orderBy("key", "size").collect()
    assert [row.position for row in sorted_rows] == list(
        accumulate((row.size for row in sorted_rows[:-1]), initial=0)
    )


def test_prefix_sums_are_exact_with_minimal_sample(small_tasks, monkeypatch):
    monkeypatch.setattr(plans, "_LEAST_KEYS", 1)
    monkeypatch.setattr(plans, "_KEYS_PER_RANGE", 1)
    df = materialize(
        small_tasks.range(10_000).selectExpr(
            "id", "id + 1 AS size", "xxhash64(id) AS tie"
        )
    )
    sums_df = materialize(prefix_sums(df, "id", "size", "tie"))
    assert sums_df.select("key_range").distinct().count() > 8
    assert values(sums_df, "id", "rank", "position") == [
        (key, key, key * (key + 1) // 2) for key in range(10_000)
    ]
