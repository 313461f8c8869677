"""Measure the gap between the greedy assignment and the optimum: most orders assigned first, then lowest cost.

Each day's transportation problem is decomposed into independent subproblems without losing exactness:

1. A plant with no more candidate orders than slots is uncontested. An order's cheapest such plant is its `fallback`,
   and its `bids` are the contested plants that are cheaper still. Treating a few extra plants as contested does not
   change the optimum, so an approximate membership filter (`Sieve`) flags them without shuffling the orders.
2. Plants not connected by bids cannot affect each other, so each connected component (`group`) is solved separately.
3. A group too large for one task starts from the greedy result and is split into partitions (`hand`), each of which
   reassigns its orders among the slots they occupy. Partition 0 also gets the free slots and, for every pair of
   plants, the orders that are cheapest to move between them. If any improvement exists then one exists
   among those, so repartitioning until partition 0 finds none converges to the optimum.
4. Partition 0 also has a size limit. If it cannot hold even one order per pair of plants, a join-based negative cycle
   search over the cheapest moves between plants finds and applies the improvements that the partitions miss.
"""

from collections import Counter
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.components import connected_components
from quayside.functions.cycles import negative_cycles
from quayside.functions.frames import (
    aggregate,
    with_sql_columns,
    join_skewed,
    union_all,
)
from quayside.functions.matching import solve_min_cost_assignment
from quayside.functions.numbering import number_rows
from quayside.functions.sieve import Sieve
from quayside.runtime import snapshot

MAX_ORDERS_PER_TASK = 100_000
_ORDERS_PER_BATCH = 5_000
# Up to this rank, Spark applies the per-window top-k limit before the shuffle.
_MOVE_CANDIDATES_PER_PAIR = 1_000

# Sentinel `seat` for an order that uses its fallback or, lacking one, stays unassigned. Never a valid plant-day key.
_UNASSIGNED = "outside"
_ASSIGNMENT_COST_EXPR = f"if(seat = '{_UNASSIGNED}', fallback, bids[seat])"
# All plant-days in an order's `bids` belong to one group, so any of them works as the join key.
_FIRST_CANDIDATE_EXPR = "get(map_keys(bids), 0)"


def greedy_optimality_gap(
    orders: DataFrame,
    choices: DataFrame,
    placements: DataFrame,
    *,
    max_orders_per_task: int = MAX_ORDERS_PER_TASK,
    max_movers_per_task: int = MAX_ORDERS_PER_TASK,
) -> DataFrame:
    """Compare the order count and cost of `placements` with the optimal assignment, per order date.

    `max_orders_per_task` caps regular partitions and `max_movers_per_task` caps partition 0. Neither affects the result.
    """
    optimal = _find_optimal_assignments(
        choices, placements, max_orders_per_task, max_movers_per_task
    )
    order_dates = orders.select("order_id", "order_date")
    outcomes = [
        order_dates.join(placements, "order_id", "left").selectExpr(
            "order_date", "optimized_total_cost AS greedy_cost"
        ),
        choices.filter("optimized_option_rank = 1").selectExpr(
            "order_date", "true AS has_options"
        ),
        optimal.selectExpr("order_date", f"{_ASSIGNMENT_COST_EXPR} AS best_cost"),
    ]
    return aggregate(
        union_all(outcomes),
        ["order_date"],
        orders_with_options="count(has_options)",
        greedy_orders="count(greedy_cost)",
        greedy_total_cost="coalesce(sum(greedy_cost), 0)",
        best_orders="count(best_cost)",
        best_total_cost="coalesce(sum(best_cost), 0)",
    )


def _find_optimal_assignments(
    choices: DataFrame, placements: DataFrame, limit: int, max_move_candidates: int
) -> DataFrame:
    """Return each order that has a usable plant, with its `bids`, `fallback` and optimal assignment (`seat`)."""
    claims = choices.filter("warehouse_daily_order_capacity > 0").selectExpr(
        "order_id",
        "order_date",
        "concat(order_date, candidate_plant_code) AS place",
        "warehouse_daily_order_capacity AS slots",
        "total_logistics_cost AS cost",
    )
    demand = snapshot(aggregate(claims, ["place", "slots"], claim_count="count(*)"))
    contested_filter = Sieve(demand.filter("claim_count > slots"), "place")
    contested = snapshot(
        contested_filter.flag(demand, "is_contested")
        .filter("is_contested")
        .select("place", "slots")
    )
    order_costs = snapshot(
        _collect_order_costs(contested_filter.flag(claims, "is_contested")),
        compact=True,
    )

    edges = order_costs.filter("size(bids) > 1").selectExpr(
        "explode(map_keys(bids))", _FIRST_CANDIDATE_EXPR
    )
    plant_days = contested.join(
        connected_components(edges).toDF("place", "group"), "place", "left"
    )
    plant_days = snapshot(with_sql_columns(plant_days, group="coalesce(group, place)"))
    competing_orders = order_costs.filter("size(bids) > 0")
    first_candidates = join_skewed(
        competing_orders.selectExpr(f"{_FIRST_CANDIDATE_EXPR} AS place"),
        plant_days,
        ["place"],
    )
    partition_counts = aggregate(
        first_candidates, ["group"], hand_count=f"ceil(count(*) / {limit})"
    )
    large_groups = snapshot(partition_counts.filter("hand_count > 1"))

    # Most groups are tiny. They share no plant-days, so a batch of them can be solved as one group.
    batch_id_expr = f"string(pmod(xxhash64(group), {1 + order_costs.count() // min(limit, _ORDERS_PER_BATCH)}))"
    batched_plant_days = with_sql_columns(
        plant_days.join(large_groups, "group", "left_anti"), group=batch_id_expr
    )
    batched_orders = with_sql_columns(
        _attach_groups(competing_orders.drop("order_id"), batched_plant_days), hand="0L"
    )
    assignments = [
        with_sql_columns(order_costs.filter("size(bids) = 0"), seat=f"'{_UNASSIGNED}'"),
        _reseat(batched_orders, batched_plant_days),
    ]
    if not large_groups.isEmpty():
        initial = snapshot(
            _init_from_placements(
                _attach_groups(
                    competing_orders, join_skewed(plant_days, large_groups, ["group"])
                ),
                placements,
            )
        )
        assignments.append(
            _reassign_until_optimal(
                initial,
                plant_days.join(large_groups, "group", "left_semi"),
                limit,
                max_move_candidates,
            )
        )
    return union_all(assignments)


def _attach_groups(orders: DataFrame, plant_days: DataFrame) -> DataFrame:
    """Return the orders that bid for `plant_days`, unassigned and with their group. The join is null-safe like `join_skewed`."""
    grouped = orders.join(
        plant_days, F.expr(f"{_FIRST_CANDIDATE_EXPR} <=> place")
    ).drop("place", "slots")
    return with_sql_columns(grouped, seat=f"'{_UNASSIGNED}'")


def _init_from_placements(orders: DataFrame, placements: DataFrame) -> DataFrame:
    """Assign each order to its plant in `placements`, if that plant is among its bids."""
    joined = orders.join(
        placements.select("order_id", "optimized_plant_code"), "order_id", "left"
    )
    plant_day_expr = "concat(order_date, optimized_plant_code)"
    return with_sql_columns(
        joined,
        seat=f"if(map_contains_key(bids, {plant_day_expr}), {plant_day_expr}, seat)",
    ).drop("optimized_plant_code")


def _collect_order_costs(claims: DataFrame) -> DataFrame:
    """Aggregate claims to one row per order, with its `fallback` cost and a possibly empty `bids` map."""
    per_order = aggregate(
        claims,
        ["order_id", "order_date"],
        fallback="min(cost) FILTER (WHERE NOT is_contested)",
        bids="collect_list(struct(place, cost)) FILTER (WHERE is_contested)",
    )
    cheaper_bids_expr = "filter(bids, bid -> (bid.cost >= fallback) IS NOT TRUE)"
    return with_sql_columns(
        per_order, bids=f"map_from_entries(sort_array({cheaper_bids_expr}))"
    )


def _reassign_until_optimal(
    assignments: DataFrame, plant_days: DataFrame, limit: int, max_move_candidates: int
) -> DataFrame:
    """Reassign until optimal. Terminates because every iteration but the last assigns more orders or lowers the cost."""
    for iteration in count():
        moves = snapshot(
            _cheapest_moves(
                assignments, plant_days, min(limit, _MOVE_CANDIDATES_PER_PAIR)
            )
        )
        with_depth = assignments.join(
            aggregate(moves, ["order_id"], depth="min(depth)"), "order_id", "left"
        )
        sort_keys = [
            F.asc_nulls_last("depth"),
            F.xxhash64("order_id", F.lit(iteration)),
        ]
        ranked = snapshot(number_rows(with_depth, sort_keys, ["group"]))
        partitioned = with_sql_columns(
            ranked,
            hand=f"if(depth IS NOT NULL AND position <= {max_move_candidates}, 0, 1 + position % hand_count)",
        )
        used_slots = aggregate(
            assignments.withColumnRenamed("seat", "place"), ["place"], taken="count(*)"
        )
        free_slots = with_sql_columns(
            plant_days.join(used_slots, "place", "left"),
            slots="slots - coalesce(taken, 0)",
        )
        reassigned = snapshot(
            _reseat(partitioned.drop("depth", "position"), free_slots)
        )
        if not reassigned.filter("has_moved").isEmpty():
            assignments = reassigned.drop("hand", "has_moved")
            continue

        overflow_groups = snapshot(
            ranked.filter(f"depth = 0 AND position > {max_move_candidates}")
            .select("group")
            .distinct()
        )
        if overflow_groups.isEmpty():
            return assignments
        graph_inputs = (
            join_skewed(df, overflow_groups, ["group"], "left_semi")
            for df in (moves.filter("depth = 0"), free_slots)
        )
        changes = snapshot(_improving_moves(*graph_inputs))
        if changes.isEmpty():
            return assignments
        updated = with_sql_columns(
            assignments.join(changes, "order_id", "left"), seat="coalesce(target, seat)"
        )
        assignments = snapshot(updated.drop("target"))


def _cheapest_moves(
    assignments: DataFrame, plant_days: DataFrame, max_per_pair: int
) -> DataFrame:
    """Return the cheapest orders to move for each (`seat`, `target`) pair. A null cost means unassigned.

    Moves are ranked by the change in unassigned orders (`major`), then in cost (`minor`). `depth` is the normalized
    rank: 0 for a pair's cheapest move, approaching 1 for the last one returned.
    """
    alternatives_expr = f"explode(map_concat(bids, map('{_UNASSIGNED}', fallback))) AS (target, new_cost)"
    moves = with_sql_columns(
        assignments.selectExpr(
            "group",
            "order_id",
            "seat",
            f"{_ASSIGNMENT_COST_EXPR} AS old_cost",
            alternatives_expr,
        ),
        major="bigint(new_cost IS NULL) - bigint(old_cost IS NULL)",
        minor="coalesce(new_cost, 0) - coalesce(old_cost, 0)",
    ).filter("target != seat")
    ranked = with_sql_columns(
        moves,
        rank="row_number() OVER (PARTITION BY group, seat, target ORDER BY major, minor, order_id)",
    )
    # A plant-day cannot take more orders than it has slots. Keep twice as many, since some may move elsewhere.
    quotas = plant_days.selectExpr("place AS target", "2L * slots AS quota")
    top_moves = join_skewed(
        ranked.filter(f"rank <= {max_per_pair}"), quotas, ["target"], "left"
    )
    return with_sql_columns(
        top_moves, depth=f"(rank - 1) / least(quota, {max_per_pair})"
    ).filter("depth < 1")


def _improving_moves(moves: DataFrame, free: DataFrame) -> DataFrame:
    """Return the `order_id` and `target` of moves that together improve each suboptimal group."""
    # A chain of moves may start at any plant-day and end at one with a free slot. Dummy edges from and to `_UNASSIGNED`
    # close it into a cycle. Each move gets a small penalty so that rounding error never looks like an improvement.
    penalized_cost_expr = "minor + 2e-9 * (1 + abs(minor))"
    edges = [
        moves.selectExpr(
            "group",
            "seat AS source",
            "target",
            "order_id",
            "major",
            f"{penalized_cost_expr} AS minor",
        ),
        free.selectExpr("group", f"'{_UNASSIGNED}' AS source", "place AS target"),
        free.filter("slots > 0").selectExpr(
            "group", "place AS source", f"'{_UNASSIGNED}' AS target"
        ),
    ]
    cycles = negative_cycles(union_all(edges).fillna(0, ["major", "minor"]))

    # Cycles that share a plant-day or an order conflict, so only the best is applied.
    resources_expr = f"explode(array_remove(array_compact(concat(path.source, path.order_id)), '{_UNASSIGNED}')) AS need"
    cycle_resources = cycles.selectExpr("struct(weight, path) AS cycle", resources_expr)
    with_best_cycle = join_skewed(
        cycle_resources,
        aggregate(cycle_resources, ["need"], winner="min(cycle)"),
        ["need"],
    )
    disjoint_cycles = aggregate(
        with_best_cycle, ["cycle"], has_won="bool_and(cycle = winner)"
    ).filter("has_won")
    return (
        disjoint_cycles.selectExpr("inline(cycle.path)")
        .filter("order_id IS NOT NULL")
        .select("order_id", "target")
    )


def _reseat(hands: DataFrame, free_slots: DataFrame) -> DataFrame:
    """Optimally reassign each partition's orders among its slots; partition 0 may also use its group's free slots."""
    hands = with_sql_columns(hands, has_moved="false")
    grouped_slots = free_slots.selectExpr(
        "group AS slot_group", "0L AS hand", "place", "slots"
    ).groupBy("slot_group", "hand")
    return (
        hands.groupBy("group", "hand")
        .cogroup(grouped_slots)
        .applyInArrow(_reassign_partition, hands.schema)
    )


def _reassign_partition(hand: pa.Table, free: pa.Table) -> pa.Table:
    current = hand["seat"].to_pylist()
    order_costs = [
        {plant_day: _to_fixed_point(cost) for plant_day, cost in entries}
        for entries in hand["bids"].to_pylist()
    ]
    fallbacks = [
        None if cost is None else _to_fixed_point(cost)
        for cost in hand["fallback"].to_pylist()
    ]
    # Leaving one more order unassigned must cost more than any reassignment can save.
    max_abs_costs = (
        max(map(abs, (*costs.values(), fallback or 0)))
        for costs, fallback in zip(order_costs, fallbacks)
    )
    unassigned_penalty = 1 + 2 * sum(max_abs_costs)
    for costs, fallback in zip(order_costs, fallbacks):
        costs[_UNASSIGNED] = unassigned_penalty if fallback is None else fallback

    capacities = Counter(current)
    capacities.update(dict(zip(free["place"].to_pylist(), free["slots"].to_pylist())))
    capacities[_UNASSIGNED] = len(current)
    optimal = solve_min_cost_assignment(order_costs, capacities)
    if (
        sum(
            costs[new] - costs[old]
            for costs, old, new in zip(order_costs, current, optimal)
        )
        >= 0
    ):
        return hand
    has_moved = [old != new for old, new in zip(current, optimal)]
    return (
        hand.drop_columns(["seat", "has_moved"])
        .append_column("seat", [optimal])
        .append_column("has_moved", [has_moved])
    )


def _to_fixed_point(cost: float) -> int:
    """Convert a cost to integer billionths, so sums are exact and rounding errors cannot make the search loop."""
    return round(max(-1e200, min(1e200, cost)) * 1e9)
