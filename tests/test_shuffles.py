"""Tests for shuffled row counts when tables are too large to broadcast. All data is synthetic."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from quayside.functions.frames import with_sql_columns
from quayside.operators import orders, scenarios, summaries
from quayside.operators.routing import valid_shipping_options
from quayside.plans.model import LiveModel
from quayside.runtime import bucketed_snapshot, snapshot
from quayside.sources.buckets import Buckets
from tests.support.compare import assert_tables_equal, count_shuffled_rows, values


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def model(session, five_orders_dir):
    return LiveModel.over(session, five_orders_dir)


def test_finding_superseded_orders_does_not_shuffle_unique_orders(
    session, model, monkeypatch
):
    numbered_df = session.range(1_010).crossJoin(model.orders.limit(1))
    silver_df = snapshot(
        with_sql_columns(numbered_df, order_id="string(id % 1000)").drop("id")
    )
    monkeypatch.setattr(orders, "snapshot", snapshot_spy := Mock(wraps=snapshot))
    assert values(orders.excluded_orders(silver_df), "order_id", "row_count") == [
        (str(n), 1) for n in range(10)
    ]
    assert count_shuffled_rows(snapshot_spy.call_args.args[0]) < 100


def test_order_is_shuffled_once_after_stock_join_regardless_of_plant_count(
    spark, five_orders_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    model = LiveModel.over(session, five_orders_dir)
    buckets = model.order_buckets
    outlets_df = model.routing.outlets
    unsold_products_df = session.range(1_000).selectExpr(
        "sha2(string(id), 256) AS product_id"
    )
    large_outlets_df = snapshot(
        outlets_df.unionByName(
            unsold_products_df.crossJoin(outlets_df.drop("product_id").limit(1))
        )
    )
    routing = replace(
        model.routing,
        outlets=large_outlets_df,
        lines=model.routing.lines.hint("broadcast"),
    )
    replicated_df = with_sql_columns(
        session.range(1_000).crossJoin(model.orders),
        order_id="concat(order_id, '-', id)",
    ).drop("id")
    orders_df = bucketed_snapshot(replicated_df, buckets)
    options_df = valid_shipping_options(orders_df, routing, by_order=buckets)
    assert count_shuffled_rows(options_df) <= 2 * (
        orders_df.count() + large_outlets_df.count()
    )
    assert_tables_equal(options_df, valid_shipping_options(orders_df, model.routing))


def test_plant_days_without_displaced_orders_are_not_shuffled(session):
    first_choices_df = session.range(1_000).selectExpr(
        "string(id) AS order_id",
        "date_add(date'2024-01-01', int(id)) AS order_date",
        "'P1' AS candidate_plant_code",
        "1 AS optimized_option_rank",
        "5D AS total_logistics_cost",
    )
    bucketed_df = bucketed_snapshot(first_choices_df, Buckets("order_id", 3))
    costs_df = scenarios.cost_of_capacity(
        bucketed_df, bucketed_df.filter("int(order_id) >= 7")
    )
    assert count_shuffled_rows(costs_df) < 30
    assert values(costs_df) == [("P1", 1_000, 993, 0, 7, 0.0, 7)]


def test_rollup_counts_distinct_customers_without_shuffling_each_per_grouping_set(
    session,
):
    assignments_df = session.range(1_000).selectExpr(
        "string(id % 500) AS customer",
        "add_months(date'2024-01-01', int(id DIV 500)) AS order_date",
        "'STANDARD' AS service_level",
        "'AIR' AS optimized_transport_mode",
        "3D AS historical_total_cost",
        "2D AS optimized_total_cost",
        "1D AS estimated_savings",
        "1 AS optimized_tpt_day_count",
        "2 AS historical_tpt_day_count",
    )
    rollup_df = summaries.savings_rollup(assignments_df)
    assert count_shuffled_rows(rollup_df) < 2_200
    month_totals = [("2024-01", 500, 500), ("2024-02", 500, 500), ("all", 1_000, 500)]
    assert values(
        rollup_df, "year_month", "orders_compared", "customer_count"
    ) == sorted(month_totals * 4)
