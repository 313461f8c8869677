"""Sequential greedy allocation for queues too large for one task and too interdependent to resolve by counting.

Orders are sorted by pool, where a pool is a set of plants that can displace each other's orders. They are range
partitioned into task-sized chunks (`leg`) and materialized once. All chunks are allocated in parallel, each using an
estimate of the capacity consumed by earlier chunks. Each chunk also reports the range of estimates for which its result
holds. The estimates are then updated, and only the chunks whose estimate falls outside that range are recomputed.

A pool within a single chunk is correct after one pass. For a larger pool, each pass fixes at least the first incorrect
chunk, and in practice every chunk up to the point where the next plant reaches capacity.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.components import connected_components
from quayside.functions.frames import aggregate, with_sql_columns, join_skewed
from quayside.runtime import bucketed_snapshot, snapshot
from quayside.sources.buckets import Buckets

# Smaller chunks would add task overhead for no benefit.
_MIN_CLAIMS_PER_CHUNK = 200
_UNBOUNDED = 1 << 62

# Slots taken per chunk (`leg`) and plant-day (`place`), valid while earlier chunks use between `least` and `most`.
_CHUNK_COUNTS_SCHEMA = pa.schema(
    {"leg": pa.int32(), "place": pa.string()}
    | dict.fromkeys(["taken", "least", "most"], pa.int64())
)


def allocate_in_chunks(
    claims: DataFrame, day: list[str], turn: list[str], claims_per_leg: int
) -> DataFrame:
    """Return the day, order id and rank of each granted claim. `claims` needs `room` (available capacity) and `is_safe`."""
    chunked_orders = _line_up(
        claims, day, turn, max(claims_per_leg, _MIN_CLAIMS_PER_CHUNK)
    )
    counts_schema = from_arrow_schema(_CHUNK_COUNTS_SCHEMA)

    def cogroup_by_chunk(estimates: DataFrame, orders: DataFrame):
        return orders.groupBy("leg").cogroup(
            estimates.selectExpr("leg AS for_leg", "place", "used").groupBy("for_leg")
        )

    estimates = with_sql_columns(
        claims.sparkSession.createDataFrame(_CHUNK_COUNTS_SCHEMA.empty_table()),
        used="0L",
    )
    is_stale = F.lit(True)
    while True:
        chunks = cogroup_by_chunk(
            estimates.where(is_stale),
            chunked_orders.where(is_stale).select("leg", *turn, "places", "rooms"),
        )
        recomputed = chunks.applyInArrow(
            lambda orders, estimate: _allocate_chunk(orders, estimate, turn)[0],
            counts_schema,
        )
        chunk_counts = recomputed.unionByName(estimates.where(~is_stale).drop("used"))
        estimates = snapshot(
            with_sql_columns(
                chunk_counts,
                used="sum(taken) OVER (PARTITION BY place ORDER BY leg) - taken",
            )
        )
        # Safe to collect: at most one chunk id per task in a pass.
        stale_ids = [
            chunk_id
            for (chunk_id,) in estimates.where("used NOT BETWEEN least AND most")
            .select("leg")
            .distinct()
            .collect()
        ]
        if not stale_ids:
            break
        is_stale = F.col("leg").isin(stale_ids)

    schema = chunked_orders.selectExpr(
        *day, "order_id", "ranks[0] AS optimized_option_rank"
    ).schema
    return cogroup_by_chunk(estimates, chunked_orders).applyInArrow(
        lambda orders, estimate: _get_granted_claims(orders, estimate, day, turn),
        schema,
    )


def _line_up(
    claims: DataFrame, day: list[str], turn: list[str], claims_per_leg: int
) -> DataFrame:
    """Return one row per order with its chunk id (`leg`) and its `places`, `rooms` and `ranks` through its first safe claim."""
    plant_day_expr = f"concat_ws('|', {', '.join(day)}, candidate_plant_code)"
    per_order = aggregate(
        with_sql_columns(
            claims,
            claim=f"struct(optimized_option_rank AS rank, {plant_day_expr} AS place, room, is_safe)",
        ),
        [*day, *turn],
        claims="sort_array(collect_list(claim))",
    )
    with_unsafe_count = with_sql_columns(
        per_order,
        unsafe="int(coalesce(nullif(array_position(claims.is_safe, true), 0) - 1, size(claims)))",
    )
    orders = snapshot(
        with_sql_columns(
            with_unsafe_count, claims="slice(claims, 1, unsafe + 1)"
        ).selectExpr(
            *day,
            *turn,
            "unsafe",
            "claims.place AS places",
            "claims.room AS rooms",
            "claims.rank AS ranks",
        )
    )

    # Link each of an order's plant-days to its first one. Plant-days that never reject a claim do not connect pools.
    edges = orders.selectExpr(
        "places[0] AS node", "unsafe", "posexplode(places) AS (number, place)"
    )
    edges = snapshot(
        aggregate(
            edges,
            ["node", "place"],
            claims="count(*)",
            may_refuse="bool_or(number < unsafe)",
        )
    )
    contested_edges = join_skewed(
        edges,
        edges.where("may_refuse").select("place").distinct(),
        ["place"],
        "left_semi",
    )
    pools = connected_components(contested_edges.select("node", "place"))

    num_chunks = math.ceil(
        (edges.selectExpr("sum(claims)").first()[0] or 1) / claims_per_leg
    )
    with_pool = join_skewed(
        with_sql_columns(orders, node="places[0]"), pools, ["node"], "left"
    )
    partitioned = with_pool.repartitionByRange(
        num_chunks, F.coalesce("component", "node"), *turn
    )
    chunked_orders = partitioned.withColumn("leg", F.spark_partition_id())
    return bucketed_snapshot(
        chunked_orders.drop("unsafe", "node", "component"), Buckets("leg", num_chunks)
    )


def _allocate_chunk(
    orders: pa.Table, estimate: pa.Table, turn: list[str]
) -> tuple[pa.Table, pa.Table, list[int]]:
    """Allocate a chunk and return its slot counts, its orders sorted by `turn`, and the flattened indices of granted claims."""
    orders = orders.sort_by([(column, "ascending") for column in turn])
    plant_day_lists = orders["places"].combine_chunks()
    encoded = plant_day_lists.flatten().dictionary_encode()
    plant_day_ids = encoded.indices.to_numpy().tolist()
    capacities = orders["rooms"].combine_chunks().flatten().to_numpy().tolist()
    usage_by_plant_day = dict(
        zip(estimate["place"].to_pylist(), estimate["used"].to_pylist())
    )
    prior_usage = [
        usage_by_plant_day.get(plant_day, 0)
        for plant_day in encoded.dictionary.to_pylist()
    ]

    allocated = [0] * len(prior_usage)
    min_usage = [0] * len(prior_usage)
    max_usage = [_UNBOUNDED] * len(prior_usage)
    granted_indices = []
    for start, end in pairwise(
        [0, *np.cumsum(plant_day_lists.value_lengths()).tolist()]
    ):
        for claim_index in range(start, end):
            plant_day_id = plant_day_ids[claim_index]
            remaining = capacities[claim_index] - allocated[plant_day_id]
            if prior_usage[plant_day_id] < remaining:
                allocated[plant_day_id] += 1
                max_usage[plant_day_id] = min(max_usage[plant_day_id], remaining - 1)
                granted_indices.append(claim_index)
                break
            if remaining > min_usage[plant_day_id]:
                min_usage[plant_day_id] = remaining
    chunk_ids = [orders["leg"][0].as_py()] * len(prior_usage)
    return (
        pa.table(
            [chunk_ids, encoded.dictionary, allocated, min_usage, max_usage],
            schema=_CHUNK_COUNTS_SCHEMA,
        ),
        orders,
        granted_indices,
    )


def _get_granted_claims(
    orders: pa.Table, estimate: pa.Table, day: list[str], turn: list[str]
) -> pa.Table:
    _, orders, granted_indices = _allocate_chunk(orders, estimate, turn)
    ranks = orders["ranks"].combine_chunks()
    granted_indices = pa.array(granted_indices, pa.int64())
    assigned_orders = orders.select([*day, "order_id"]).take(
        ranks.value_parent_indices().take(granted_indices)
    )
    return assigned_orders.append_column(
        "optimized_option_rank", ranks.flatten().take(granted_indices)
    )
