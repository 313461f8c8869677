"""Tests for the physical plan properties needed to handle large and skewed input."""

import re
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote

import pytest

from quayside.functions.frames import aggregate, join_skewed
from quayside.operators import allocation, choices, orders
from quayside.operators.routing import valid_shipping_options
from quayside.plans import catalog, stages
from quayside.plans.model import LiveModel
from quayside.queries import sql
from quayside.runtime import snapshot
from quayside.sources import files
from quayside.sources.buckets import Buckets
from quayside.sources.warehouse import Warehouse
from tests.support.compare import assert_tables_equal, physical_plan, shuffled_columns


@pytest.fixture(scope="module")
def large(spark, awkward_dir):
    """Return a model with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return LiveModel.over(session, awkward_dir)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = snapshot(
        session.range(100_000).selectExpr(
            "if(id % 3 > 0, 'hot', string(id % 100)) AS team", "id"
        )
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("team").count(), ["team"])
    assert "skew=true" in physical_plan(
        aggregate(joined_df, ["team"], mean="sum(id / count)")
    )


def test_orders_are_partially_deduplicated_before_shuffle(large):
    plan = physical_plan(large.scan_orders())
    assert plan.index("Exchange hashpartitioning(order_id") < plan.index(
        "row_number(), 1, Partial"
    )


def test_ranking_with_small_network_only_shuffles_to_deduplicate_orders(
    spark, data_dir
):
    model = LiveModel.over(spark, str(data_dir / "sf0.01"))
    plan = physical_plan(
        choices.rank_options(model.scan_options(by_order=True)).filter(
            "optimized_option_rank = 50"
        )
    )
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert "SortMergeJoin" not in plan


def test_orders_join_historical_costs_without_shuffle(large):
    plan = physical_plan(large.shipments)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_customer_lookup_only_shuffles_vmi_restricted_candidates(large):
    plan = physical_plan(large.options)
    assert "EqualTo(is_candidate_plant_vmi" in plan or re.search(
        r"Filter .*is_candidate_plant_vmi_restricted", plan
    )
    assert plan.index("Union") < plan.index(
        "hashpartitioning(coalesce(candidate_plant_code"
    )


def test_bucket_count_scales_with_row_count_regardless_of_file_size(spark):
    small, big = (
        Buckets.sized_for(snapshot(spark.range(row_count)), "id")
        for row_count in (600_000, 1_800_000)
    )
    assert (small, big) == (Buckets("id", 6), Buckets("id", 18))
    assert Buckets.sized_for(
        spark.range(600_000).selectExpr("id * (id % 2) AS id"), "id"
    ).has_hot_key


@pytest.mark.parametrize("is_hot", [False, True])
def test_orders_are_bucketed_in_one_shuffle_unless_key_is_hot(large, is_hot):
    buckets = Buckets("order_id", 5, is_hot)
    current_df = buckets.deal(orders.current_orders(large.silver_orders, buckets))
    plan = physical_plan(current_df)
    assert plan.count("Exchange hashpartitioning") == 1 + is_hot
    if is_hot:
        assert plan.rindex("Exchange hashpartitioning") < plan.index(
            "row_number(), 1, Partial"
        )
    assert_tables_equal(current_df, large.scan_orders())


def test_options_are_written_with_one_task_per_bucket(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    warehouse = Warehouse(session, str(tmp_path))
    stages.store_shipping_options(LiveModel.over(session, awkward_dir), warehouse)
    task_ids = {
        re.search(r"/part-(\d+)", path)[1]
        for path in warehouse.read(catalog.OPTIONS).inputFiles()
    }
    assert len(task_ids) == 3


def test_assignment_and_diagnostics_share_one_allocation_on_claim_columns(
    large, monkeypatch
):
    allocate_spy = Mock(wraps=allocation.allocate_capacity)
    model = LiveModel(large.bronze)
    monkeypatch.setattr(allocation, "allocate_capacity", allocate_spy)
    assert_tables_equal(
        model.assignments.select(*model.placements.columns), model.placements
    )
    assert [call.args[0].columns for call in allocate_spy.call_args_list] == [
        list(allocation.CLAIM_COLUMNS)
    ]
    assert "Arrow" not in physical_plan(model.assignments)


def test_parsed_orders_snapshot_uses_table_compression_codec(
    spark, warehouse, five_orders_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_folders = set(checkpoint_dir.iterdir())
    stages.store_silver_orders(LiveModel.over(spark, five_orders_dir).bronze, warehouse)
    snapshots = (
        spark.read.parquet(str(folder))
        for folder in set(checkpoint_dir.iterdir()) - existing_folders
    )
    (parsed_df,) = (df for df in snapshots if "canonical_id" in df.columns)
    assert {path.split(".")[-2] for path in parsed_df.inputFiles()} == {"zstd"}


def test_option_files_are_sorted_by_lane_and_weight(spark, warehouse, awkward_dir):
    stages.store_shipping_options(LiveModel.over(spark, awkward_dir), warehouse)
    port_nulls_first = (
        "historical_orig_port IS NOT NULL",
        "coalesce(historical_orig_port, '')",
    )
    sort_keys = ("dest_port", "service_level", *port_nulls_first, "weight")
    for path in warehouse.read(catalog.OPTIONS).inputFiles():
        stored_rows = spark.read.parquet(unquote(path)).selectExpr(*sort_keys).collect()
        assert stored_rows and stored_rows == sorted(stored_rows)


def test_capacity_usage_plan_excludes_route_details(large):
    assert "line_id" not in physical_plan(large.optimized_usage)


def test_unassigned_orders_plan_excludes_route_details(large):
    assert "line_id" not in physical_plan(large.unassigned)


def test_assignments_plan_does_not_sort_by_order_id(large):
    assert not re.search(r"Sort \[order_id", physical_plan(large.assignments))


def test_bucketed_options_are_ranked_without_window(large):
    ranked_df = choices.plant_choices(large.orders, large.routing, large.order_buckets)
    plan = physical_plan(ranked_df)
    assert plan.rindex("Window") < plan.index("min_by(line_id")
    assert_tables_equal(ranked_df, choices.plant_choices(large.orders, large.routing))


def test_choice_total_cost_is_recomputed_exactly_without_being_stored(spark, large):
    assert (
        "total_logistics_cost"
        not in spark.read.parquet(*map(unquote, large.choices.inputFiles())).columns
    )
    expected_df = choices.plant_choices(large.orders, large.routing)
    assert sorted(large.choices.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_allocation_shuffle_has_no_duplicate_capacity_column(large):
    allocated_df = allocation.allocate_capacity(
        large.choices.select(*allocation.CLAIM_COLUMNS)
    )
    assert shuffled_columns(allocated_df) == set(allocation.CLAIM_COLUMNS)
