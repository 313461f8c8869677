"""Greedy assignment of orders to plants under daily capacity.

The algorithm is sequential: orders are processed in priority order, and each gets its best-ranked plant with remaining
capacity. A running count per plant does not reproduce it, because displacing one order cascades to others. Three
properties let Spark compute exactly the sequential result in parallel:

* Days do not share capacity. Spark sorts a day's claims (a claim is an order's request for one plant), and one task
  scans them batch by batch, keeping only a count per plant. A day is *skewed* if that task would be a straggler: it has
  more than one core's share of all claims. Input growth alone therefore makes no day skewed.
* Most outcomes are known without a scan. A claim is *safe* if the plant has capacity even if every earlier
  claim on it succeeds, and *infeasible* if the earlier orders that rank the plant best already fill it. An order
  whose best remaining claim is safe is settled. Skewed days go through these pruning passes, as plain window
  functions, until the pending claims fit in one task. The passes continue only while each halves the pending
  claims, so their total cost is at most twice that of the first.
* If a pass settles fewer, as when plants fill up one after another, the rest goes to `allocate_in_chunks`. That stores
  the claims once, separates independent pools of plants, and iterates only on a small table of used slots.

No task holds a whole day in memory, and a day or a plant that dominates the input is never left to one task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.functions.frames import aggregate, with_sql_columns, union_all
from quayside.functions.numbering import (
    count_preceding_rows,
    assign_range_ids,
    number_rows,
)
from quayside.operators.choices import attach_route_details
from quayside.operators.relay import allocate_in_chunks
from quayside.operators.routing import RoutingTables
from quayside.runtime import bucketed_snapshot, snapshot
from quayside.sources.buckets import Buckets

# About 100 MB of rows, which one task scans in a fraction of a second.
MAX_CLAIMS_PER_TASK = 500_000

_PLANT_COLUMN = "candidate_plant_code"
_RANK_COLUMN = "optimized_option_rank"
_NON_ROUTE_COLUMNS = ("unit_quant", "weight", "option_count", "historical_freight_cost")

# The plant choice columns that allocation requires. Other columns are passed through, so drop any that are not needed.
CLAIM_COLUMNS = (
    "order_id",
    "order_date",
    _PLANT_COLUMN,
    _RANK_COLUMN,
    "warehouse_daily_order_capacity",
)


def allocate_capacity(
    choices: DataFrame,
    *,
    day: Sequence[str] = ("order_date",),
    priority: Sequence[str] = (),
    slots: str | Sequence[str] = "warehouse_daily_order_capacity",
    max_claims_per_task: int | None = None,
) -> DataFrame:
    """Return the row of `choices` allocated to each order, omitting orders whose plants are all full.

    `choices` has one row per order and plant, ranked from 1 as by `plant_choices`. It is read more than once, so
    pass a stored or snapshotted table. Orders share capacity if they match on the `day` columns, which must not be null.
    They are sorted by the `priority` columns, then by order id as a string ('10' before '9'). `slots` is a Spark
    SQL expression for the number of orders that the row's plant can take on its day. `max_claims_per_task` sets the
    threshold above which a day is treated as skewed, which never changes the result.

    A sequence of `slots` defines scenarios. Each is allocated independently and numbered from 0 in a `scenario` column.
    """
    day, sort_cols = list(day), [*priority, "order_id"]
    slots, scenario_cols = (
        ([slots], []) if isinstance(slots, str) else (slots, ["scenario"])
    )
    capacity_exprs = {
        f"room_{index}": f"coalesce(CAST({expr} AS BIGINT), 0)"
        for index, expr in enumerate(slots)
    }
    claims = with_sql_columns(choices, **capacity_exprs).where(
        " OR ".join(f"{column} > 0" for column in capacity_exprs)
    )
    daily_counts = aggregate(claims, day, claim_count="count(*)")
    total_claims, max_daily_claims = daily_counts.selectExpr(
        "coalesce(sum(claim_count), 0)", "coalesce(max(claim_count), 0)"
    ).first()
    limit = skew_threshold = max_claims_per_task
    if limit is None:
        cores = max(claims.sparkSession.sparkContext.defaultParallelism, 2)
        limit = MAX_CLAIMS_PER_TASK
        skew_threshold = max(MAX_CLAIMS_PER_TASK, total_claims // cores)

    def allocate_unskewed(unskewed: DataFrame) -> DataFrame:
        allocated = _walk_days(unskewed, day, sort_cols, total_claims, capacity_exprs)
        return allocated.select(
            *choices.columns,
            *(F.col("room_number").alias(name) for name in scenario_cols),
        )

    if max_daily_claims <= skew_threshold:
        return allocate_unskewed(claims)

    skewed_days = snapshot(_skewed_days(claims, day, skew_threshold).select(*day))
    unskewed, skewed = (
        claims.join(skewed_days, day, how) for how in ("left_anti", "left_semi")
    )
    capacity_col = (
        F.posexplode(F.array(*capacity_exprs)).alias(*scenario_cols, "room")
        if scenario_cols
        else F.col("room_0").alias("room")
    )
    skewed = skewed.select("*", capacity_col).where("room > 0")
    group_cols = [*scenario_cols, *day]
    granted = _settle_days(
        skewed.select(*group_cols, *sort_cols, _PLANT_COLUMN, _RANK_COLUMN, "room"),
        group_cols,
        sort_cols,
        limit,
    )
    skewed_allocated = skewed.join(granted, granted.columns, "left_semi")
    return allocate_unskewed(unskewed).unionByName(
        skewed_allocated.select(*choices.columns, *scenario_cols)
    )


def assign_routes(
    choices: DataFrame, routing: RoutingTables, buckets: Buckets | None = None
) -> DataFrame:
    """Allocate daily capacity and return each assigned order with the plant, route, rank and costs of its option.

    Pass the `buckets` that `choices` is stored in to shuffle only the claim columns. The granted ranks are then
    snapshotted, so the result can be reread without repeating the allocation, and joined by order without a shuffle.
    """
    if buckets:
        return granted_routes(choices, grant_slots(choices, buckets), routing)
    return attach_route_details(
        allocate_capacity(choices.drop(*_NON_ROUTE_COLUMNS)).drop("order_date"), routing
    )


def grant_slots(choices: DataFrame, buckets: Buckets) -> DataFrame:
    """Allocate once on the claim columns, and snapshot each assigned order's plant and rank, bucketed like `choices`."""
    granted = allocate_capacity(choices.select(*CLAIM_COLUMNS))
    return bucketed_snapshot(
        granted.selectExpr(
            "order_id", f"{_PLANT_COLUMN} AS optimized_plant_code", _RANK_COLUMN
        ),
        buckets,
    )


def granted_routes(
    choices: DataFrame, grants: DataFrame, routing: RoutingTables
) -> DataFrame:
    """Build the `assign_routes` result from the output of `grant_slots`."""
    ranks = grants.selectExpr("order_id AS winner", f"{_RANK_COLUMN} AS granted").hint(
        "shuffle_hash"
    )
    # Compare ranks by subtraction: a plain equality would become a second join key and make Spark shuffle both sides.
    allocated = choices.join(
        ranks,
        F.expr(f"order_id = winner AND {_RANK_COLUMN} - granted = 0"),
        "left_semi",
    )
    return attach_route_details(
        allocated.drop("order_date", *_NON_ROUTE_COLUMNS), routing
    )


def allocate_backlog(
    choices: DataFrame,
    routing: RoutingTables,
    *,
    max_claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Assign all orders to one shared set of slots, regardless of order date, and number the slots."""
    backlog = with_sql_columns(
        choices.select(*CLAIM_COLUMNS, "line_id", "total_logistics_cost"),
        backlog="'all dates'",
    )
    allocated = allocate_capacity(
        backlog, day=["backlog"], max_claims_per_task=max_claims_per_task
    )
    numbered = number_rows(
        snapshot(allocated), ["order_id"], within=[_PLANT_COLUMN], name="slot_number"
    )
    return attach_route_details(numbered, routing).selectExpr(
        "order_id",
        "candidate_plant_code AS optimized_plant_code",
        "candidate_orig_port AS optimized_orig_port",
        "candidate_carrier AS optimized_carrier",
        "optimized_option_rank",
        "total_logistics_cost AS optimized_total_cost",
        "slot_number",
    )


def _skewed_days(claims: DataFrame, day: list[str], limit: int) -> DataFrame:
    return aggregate(claims, day, claim_count="count(*)").where(
        f"claim_count > {limit}"
    )


def _count_skewed_claims(claims: DataFrame, day: list[str], limit: int) -> int:
    return (
        _skewed_days(claims, day, limit)
        .selectExpr("coalesce(sum(claim_count), 0)")
        .first()[0]
    )


def _walk_days(
    claims: DataFrame,
    day: list[str],
    turn: list[str],
    claim_count: int = 0,
    rooms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Allocate sequentially, sorted by `turn`, on days known to fit in one task. A large `claim_count` gets more tasks.

    The allocation runs once for each capacity column in `rooms`, whose Spark SQL expression is evaluated only after the
    shuffle. In the granted claims, these columns are replaced by their index, `room_number`.
    """
    rooms = rooms or {"room": "room"}
    schema = claims.drop(*rooms).withColumn("room_number", F.lit(0)).schema
    # Input timestamps are in the session time zone, but output timestamps must be in UTC.
    result_schema = to_arrow_schema(schema)

    def split_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            day_changes = np.any(
                [pc.not_equal(batch[column][1:], batch[column][:-1]) for column in day],
                axis=0,
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(day_changes) + 1).tolist(), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_day = None
        for batch in split_by_day(batches):
            if (
                batch_day := [batch[column][0].as_py() for column in day]
            ) != current_day:
                current_day = batch_day
                used_by_scenario = [defaultdict(int) for _ in rooms]
                last_assigned_orders = [None] * len(rooms)
            orders, plants = (
                np.asarray(batch[column]).tolist()
                for column in ("order_id", _PLANT_COLUMN)
            )
            for scenario, column in enumerate(rooms):
                used_slots = used_by_scenario[scenario]
                last_assigned = last_assigned_orders[scenario]
                granted_indices = []
                for index, (order, plant, capacity) in enumerate(
                    zip(orders, plants, batch[column].to_numpy().tolist())
                ):
                    if order != last_assigned and used_slots[plant] < capacity:
                        used_slots[plant] += 1
                        granted_indices.append(index)
                        last_assigned = order
                last_assigned_orders[scenario] = last_assigned
                granted = batch.drop_columns(list(rooms)).take(
                    pa.array(granted_indices, pa.int64())
                )
                yield granted.append_column(
                    "room_number", pa.repeat(scenario, len(granted))
                ).cast(result_schema)

    num_partitions = math.ceil(claim_count / MAX_CLAIMS_PER_TASK)
    is_large = num_partitions > int(
        claims.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        claims.repartition(num_partitions, *day)
        if is_large
        else claims.repartition(*day)
    )
    sorted_claims = partitioned.sortWithinPartitions(
        *map(F.asc_nulls_last, (*day, *turn, _RANK_COLUMN))
    )
    return with_sql_columns(sorted_claims, **rooms).mapInArrow(
        allocate_partition, schema
    )


def _settle_days(
    claims: DataFrame, day: list[str], turn: list[str], limit: int
) -> DataFrame:
    """Return the day, order and rank of every granted claim on days that are too large for one task."""
    # If an order's first choice has zero capacity, its best claim is flagged one pass later. The result is still exact.
    claims = assign_range_ids(
        with_sql_columns(claims, is_best=f"{_RANK_COLUMN} = 1", is_settled="false"),
        [*day, _PLANT_COLUMN, *turn],
    )
    granted = []
    pending_count = claims.count()
    is_halving = True
    while pending_count and is_halving:
        claims = snapshot(_review_orders(_prune_plant_claims(claims, day, turn), day))
        granted.append(claims.where("is_settled"))
        previous_count = pending_count
        pending_count = _count_skewed_claims(claims.where("NOT is_settled"), day, limit)
        is_halving = pending_count <= previous_count / 2
    remaining = _prune_plant_claims(claims, day, turn)
    granted.append(
        allocate_in_chunks(remaining, day, turn, limit)
        if pending_count
        else _walk_days(remaining, day, turn)
    )
    return union_all(df.select(*day, "order_id", _RANK_COLUMN) for df in granted)


def _prune_plant_claims(
    claims: DataFrame, day: list[str], turn: list[str]
) -> DataFrame:
    """Drop infeasible claims and flag safe ones. Remove settled claims and deduct them from later claims' capacity."""
    counted = count_preceding_rows(
        claims,
        [*day, _PLANT_COLUMN],
        turn,
        settled="is_settled",
        possible="NOT is_settled",
        certain="is_best AND NOT is_settled",
    )
    pending = with_sql_columns(
        counted.where("NOT is_settled"), room="room - settled"
    ).where("certain < room")
    return with_sql_columns(pending, is_safe="possible < room").drop(
        "settled", "possible", "certain"
    )


def _review_orders(claims: DataFrame, day: list[str]) -> DataFrame:
    """Flag each order's best claim, settle it if it is safe, and drop the claims ranked below a safe one."""
    order_window = f"OVER (PARTITION BY {', '.join(['order_id', *day])})"
    flagged = with_sql_columns(
        claims,
        is_best=f"{_RANK_COLUMN} = min({_RANK_COLUMN}) {order_window}",
        is_needless=f"{_RANK_COLUMN} > min(if(is_safe, {_RANK_COLUMN}, NULL)) {order_window}",
    )
    remaining = flagged.where("is_needless IS NOT TRUE")
    return with_sql_columns(remaining, is_settled="is_best AND is_safe").drop(
        "is_safe", "is_needless"
    )
