"""Check that single-task and distributed allocation both match the sequential greedy reference exactly."""

from unittest.mock import Mock

import pytest

from quayside.functions.frames import aggregate
from quayside.operators import allocation, relay
from quayside.operators.allocation import allocate_capacity
from quayside.runtime import snapshot
from tests.support.claims import (
    Claim,
    make_claims_df,
    day,
    reference_greedy_assignment,
    random_claims,
)
from tests.support.compare import values


@pytest.mark.parametrize(
    "limit", [1_000_000, 40, 0], ids=["all walked", "mixed", "none walked"]
)
def test_allocation_matches_greedy_reference(spark, limit):
    claims = random_claims(seed=limit, days=150, orders=40, plants=5, most_slots=8)
    assignments_df = allocate_capacity(
        snapshot(make_claims_df(spark, claims)), max_claims_per_task=limit
    )
    assert values(assignments_df) == reference_greedy_assignment(claims)


def test_skewed_plant_day_is_split_and_matches_reference(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    claims = [Claim(day(0), str(n), 1 + n % 2, "HOT", 1_500, 1.0) for n in range(4_000)]
    claims += [
        Claim(day(0), str(n), 2 - n % 2, f"P{n % 7}", 200, 1.0) for n in range(4_000)
    ]

    row_counts = []
    original_walk_days = allocation._walk_days

    def walk_days_spy(df, *keys):
        row_counts.append(df.count())
        return original_walk_days(df, *keys)

    monkeypatch.setattr(allocation, "_walk_days", walk_days_spy)
    assert values(
        allocate_capacity(
            snapshot(make_claims_df(session, claims)), max_claims_per_task=500
        )
    ) == reference_greedy_assignment(claims)
    assert max(row_counts) <= 500


def test_displacement_cascades_to_later_orders(spark):
    claims = [Claim(day(0), "0", 1, "P0", 1, 1.0)]
    claims += [
        Claim(day(0), str(n), rank, f"P{n + rank - 2}", 1, 1.0)
        for n in range(1, 5)
        for rank in (1, 2)
    ]
    assignments_df = allocate_capacity(
        make_claims_df(spark, claims), max_claims_per_task=0
    )
    assert values(assignments_df, "order_id", "candidate_plant_code") == [
        (str(n), f"P{n}") for n in range(5)
    ]


def test_long_displacement_chain_converges_in_few_iterations(spark, monkeypatch):
    claims = [Claim(day(0), "000", 1, "P0", 1, 1.0)]
    claims += [
        Claim(day(0), f"{n:03}", rank, f"P{n + rank - 2}", 1, 1.0)
        for n in range(1, 350)
        for rank in (1, 2)
    ]
    review_orders_spy = Mock(wraps=allocation._review_orders)
    monkeypatch.setattr(allocation, "_review_orders", review_orders_spy)

    assert values(
        allocate_capacity(make_claims_df(spark, claims), max_claims_per_task=400)
    ) == reference_greedy_assignment(claims)
    assert review_orders_spy.call_count <= 3


def test_hot_product_stocked_by_many_plants_converges_in_few_iterations(
    spark, monkeypatch
):
    claims = [
        Claim(day(0), str(n), rank, f"P{rank}", 3, 1.0)
        for n in range(1_000)
        for rank in range(1, 31)
    ]
    review_orders_spy = Mock(wraps=allocation._review_orders)
    monkeypatch.setattr(allocation, "_review_orders", review_orders_spy)

    assert values(
        allocate_capacity(
            snapshot(make_claims_df(spark, claims)), max_claims_per_task=8_000
        )
    ) == reference_greedy_assignment(claims)
    assert review_orders_spy.call_count <= 3


@pytest.fixture
def lines(monkeypatch):
    """Capture the order queues materialized by `relay._line_up`."""
    queue_dfs, original_line_up = [], relay._line_up
    monkeypatch.setattr(
        relay,
        "_line_up",
        lambda *args: queue_dfs.append(original_line_up(*args)) or queue_dfs[-1],
    )
    return queue_dfs


def test_cascade_through_45_plants_materializes_claims_once(spark, monkeypatch, lines):
    claims = [
        Claim(day(0), str(n), rank, f"P{rank}", 20, 1.0)
        for n in range(45 * 20)
        for rank in range(1, 46)
    ]
    review_orders_spy = Mock(wraps=allocation._review_orders)
    monkeypatch.setattr(allocation, "_review_orders", review_orders_spy)

    assert values(
        allocate_capacity(
            snapshot(make_claims_df(spark, claims)), max_claims_per_task=5_000
        )
    ) == reference_greedy_assignment(claims)
    assert review_orders_spy.call_count == len(lines) == 1
    assert max(
        values(aggregate(lines[0], ["leg"], claims="sum(size(places))"), "claims")
    ) <= (6_000,)


def test_independent_plant_pools_are_allocated_separately(spark, lines):
    claims = [
        Claim(
            day(0),
            str(n),
            rank,
            f"P{n % 20}-{rank}" if rank < 7 else "HUB",
            5 if rank < 7 else 10_000,
            1.0,
        )
        for n in range(20 * 35)
        for rank in range(1, 8)
    ]
    assert values(
        allocate_capacity(
            snapshot(make_claims_df(spark, claims)), max_claims_per_task=600
        )
    ) == reference_greedy_assignment(claims)
    batch_pools_df = lines[0].selectExpr("leg", "int(order_id) % 20").distinct()
    assert batch_pools_df.count() < 20 + batch_pools_df.select("leg").distinct().count()


@pytest.mark.parametrize("limit", [100, 0])
def test_priority_overrides_order_id_and_capacity_can_be_scaled(spark, limit):
    claims_df = make_claims_df(
        spark, [Claim(day(0), str(n), 1, "P", 1, 10.0 - n) for n in range(5)]
    )
    assignments_df = allocate_capacity(
        claims_df,
        priority=["total_logistics_cost"],
        slots="2 * warehouse_daily_order_capacity",
        max_claims_per_task=limit,
    )
    assert values(assignments_df, "order_id") == [("3",), ("4",)]


def test_zero_capacity_returns_no_assignments(spark):
    assert allocate_capacity(
        make_claims_df(spark, [Claim(day(0), "1", 1, "P", 0, 1.0)])
    ).isEmpty()


def test_similarly_sized_days_are_processed_in_arrow_batches_without_splitting(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(allocation, "MAX_CLAIMS_PER_TASK", 10)
    monkeypatch.setattr(allocation, "_settle_days", Mock(side_effect=AssertionError))
    claims = random_claims(seed=3, days=40, orders=40, plants=5, most_slots=8)
    assert values(
        allocate_capacity(snapshot(make_claims_df(session, claims)))
    ) == reference_greedy_assignment(claims)


@pytest.mark.parametrize(("days", "is_split"), [(4, False), (1, True)])
def test_large_day_is_split_only_if_it_dominates_the_input(
    spark, monkeypatch, days, is_split
):
    settle_days_spy = Mock(wraps=allocation._settle_days)
    monkeypatch.setattr(allocation, "_settle_days", settle_days_spy)
    claims_df = spark.range(days * (allocation.MAX_CLAIMS_PER_TASK + 1)).selectExpr(
        "string(id) AS order_id",
        f"date_add('2024-01-01', int(id % {days})) AS order_date",
        "'P' AS candidate_plant_code",
        "1 AS optimized_option_rank",
        "1 AS warehouse_daily_order_capacity",
    )
    first_order_per_day_df = aggregate(
        claims_df, ["order_date"], order_id="min(order_id)"
    )
    assert values(allocate_capacity(claims_df), "order_date", "order_id") == values(
        first_order_per_day_df
    )
    assert settle_days_spy.called == is_split


@pytest.mark.parametrize("limit", [None, 40], ids=["all walked", "mixed"])
def test_each_capacity_scenario_matches_greedy_reference(spark, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    claims = random_claims(seed=5, days=20, orders=40, plants=5, most_slots=8)
    capacity_deltas = (-2, 0, 3)
    capacity_exprs = [
        f"warehouse_daily_order_capacity + {delta}" for delta in capacity_deltas
    ]
    assignments_df = snapshot(
        allocate_capacity(
            snapshot(make_claims_df(session, claims)),
            slots=capacity_exprs,
            max_claims_per_task=limit,
        )
    )
    for scenario, delta in enumerate(capacity_deltas):
        adjusted_claims = [
            claim._replace(
                warehouse_daily_order_capacity=claim.warehouse_daily_order_capacity
                + delta
            )
            for claim in claims
        ]
        expected = [claim[:4] for claim in reference_greedy_assignment(adjusted_claims)]
        assert (
            values(assignments_df.filter(f"scenario = {scenario}"), *Claim._fields[:4])
            == expected
        )
