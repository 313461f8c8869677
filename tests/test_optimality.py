"""Compare the optimal assignment with a brute-force search."""

from collections import Counter
from itertools import groupby, product
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from quayside.functions.matching import solve_min_cost_assignment
from quayside.operators import optimality
from quayside.operators.optimality import greedy_optimality_gap
from quayside.queries import planning, sql
from quayside.runtime import snapshot
from tests.support.claims import (
    Claim,
    make_claims_df,
    day,
    reference_greedy_assignment,
    random_claims,
)
from tests.support.compare import assert_tables_equal, shuffled_columns, values

COST_STRATEGY = st.integers(-5, 9)


@settings(max_examples=500, deadline=None, database=None)
@given(
    bids=st.lists(
        st.fixed_dictionaries(
            {"hall": COST_STRATEGY}, optional=dict.fromkeys("abcd", COST_STRATEGY)
        ),
        max_size=6,
    ),
    slots=st.fixed_dictionaries(dict.fromkeys("abcd", st.integers(0, 2))),
)
def test_assignment_is_feasible_and_minimizes_cost(bids, slots):
    slots = Counter(slots, hall=len(bids))
    feasible_costs = {
        assignment: sum(bid[plant] for bid, plant in zip(bids, assignment))
        for assignment in product(*bids)
        if Counter(assignment) <= slots
    }
    assert feasible_costs[tuple(solve_min_cost_assignment(bids, slots))] == min(
        feasible_costs.values()
    )


@pytest.mark.parametrize("seed", range(20))
def test_assignment_with_hub_has_no_negative_cost_cycle(seed):
    rng = Random(seed)
    plants = [f"P{number}" for number in range(15)]
    bids = [
        {plant: rng.randrange(40) for plant in ["hub", *rng.sample(plants, 3)]}
        | {"hall": rng.randrange(90)}
        for _ in range(400)
    ]
    slots = Counter(
        {plant: rng.randrange(25) for plant in plants}, hub=100, hall=len(bids)
    )
    assignment = solve_min_cost_assignment(bids, slots)
    assert Counter(assignment) <= slots

    edges = [
        (source, target, cost - bid[source])
        for bid, source in zip(bids, assignment)
        for target, cost in bid.items()
    ]
    edges += [
        (source, target, 0)
        for source in slots - Counter(assignment)
        for target in slots
    ]
    distances = dict.fromkeys(slots, 0)
    for source, target, cost in edges * len(slots):
        distances[target] = min(distances[target], distances[source] + cost)
    assert all(
        distances[target] <= distances[source] + cost for source, target, cost in edges
    )


def brute_force_optimum(claims):
    options_per_order = [
        [None, *order_claims]
        for _, order_claims in groupby(claims, lambda claim: claim.order_id)
    ]
    outcomes = []
    for combination in product(*options_per_order):
        selected = [claim for claim in combination if claim]
        plant_load = Counter(claim.candidate_plant_code for claim in selected)
        if all(
            plant_load[claim.candidate_plant_code]
            <= claim.warehouse_daily_order_capacity
            for claim in selected
        ):
            outcomes.append(
                (-len(selected), sum(claim.total_logistics_cost for claim in selected))
            )
    negated_order_count, cost = min(outcomes)
    return -negated_order_count, pytest.approx(cost)


def gap(spark, claims, **task_limits):
    choices = snapshot(make_claims_df(spark, claims))
    placements = make_claims_df(spark, reference_greedy_assignment(claims)).selectExpr(
        "order_id",
        "candidate_plant_code AS optimized_plant_code",
        "total_logistics_cost AS optimized_total_cost",
    )
    return greedy_optimality_gap(
        choices.select("order_id", "order_date").distinct(),
        choices,
        placements,
        **task_limits,
    )


@pytest.mark.parametrize("limit", [1_000, 1], ids=["whole groups", "dealt into hands"])
def test_optimal_assignment_matches_brute_force(spark, limit):
    claims = random_claims(seed=3, days=120, orders=7, plants=4, most_slots=2)
    expected = [
        (date, *brute_force_optimum(list(day_claims)))
        for date, day_claims in groupby(sorted(claims), lambda claim: claim.order_date)
    ]
    gap_df = gap(spark, claims, max_orders_per_task=limit)
    assert values(gap_df, "order_date", "best_orders", "best_total_cost") == expected


def test_partitions_respect_size_limit_when_first_cannot_hold_all_pairs(
    spark, monkeypatch
):
    original_reseat = optimality._reseat
    max_partition_sizes = []

    def reseat_spy(partitioned_df, free_slots):
        if "hand_count" in partitioned_df.columns:
            max_partition_sizes.append(
                max(values(partitioned_df.groupBy("group", "hand").count(), "count"))
            )
        return original_reseat(partitioned_df, free_slots)

    monkeypatch.setattr(optimality, "_reseat", reseat_spy)
    claims = random_claims(seed=4, days=25, orders=7, plants=5, most_slots=1)
    # Assigning all of these orders requires a chain of three reassignments.
    claims += [
        Claim(day(25), f"c{n}", rank, f"P{n + rank}", 1, rank / 10)
        for n in range(3)
        for rank in (1, 2)
    ]
    claims += [Claim(day(25), "last", 1, "P1", 1, 0.1)]
    expected = [
        (date, *brute_force_optimum(list(day_claims)))
        for date, day_claims in groupby(sorted(claims), lambda claim: claim.order_date)
    ]
    gap_df = gap(spark, claims, max_orders_per_task=2, max_movers_per_task=1)
    assert values(gap_df, "order_date", "best_orders", "best_total_cost") == expected
    assert max(max_partition_sizes) <= (2,)


def test_partitioning_large_group_preserves_optimum(spark):
    claims = random_claims(seed=5, days=3, orders=1_500, plants=6, most_slots=200)
    assert_tables_equal(gap(spark, claims, max_orders_per_task=20), gap(spark, claims))


def test_bids_are_aggregated_without_shuffling_claims(
    spark, five_orders_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(optimality, "snapshot", snapshot_spy := Mock(wraps=snapshot))
    planning.greedy_optimality_gap(session, five_orders_dir)
    (bids_df,) = (
        call.args[0]
        for call in snapshot_spy.call_args_list
        if "bids" in call.args[0].columns
    )
    assert not shuffled_columns(bids_df)
