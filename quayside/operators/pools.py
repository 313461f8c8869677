"""Capacity pools: sets of plants connected, directly or transitively, by orders they can both fulfill."""

from pyspark.sql import DataFrame

from quayside.functions.components import connected_components
from quayside.functions.frames import aggregate, with_sql_columns, join_skewed
from quayside.runtime import snapshot


def capacity_pools(options: DataFrame) -> DataFrame:
    """Return each candidate plant with its pool id (the pool's minimum plant code) and the pool's totals.

    Linking each of an order's plants to its minimum plant code gives the same components as linking all pairs.
    """
    candidates = options.selectExpr(
        "order_id",
        "candidate_plant_code AS plant_code",
        "warehouse_daily_order_capacity AS capacity",
    ).distinct()
    with_min_plant = with_sql_columns(
        candidates, anchor="min(plant_code) OVER (PARTITION BY order_id)"
    )
    edges = snapshot(
        aggregate(
            with_min_plant, ["plant_code", "capacity", "anchor"], orders="count(*)"
        )
    )
    components = connected_components(edges.select("plant_code", "anchor")).toDF(
        "plant_code", "pool_id"
    )

    # Count each order only once, at its minimum plant code.
    plants = aggregate(
        edges,
        ["plant_code", "capacity"],
        orders="sum(if(plant_code = anchor, orders, 0))",
    )
    members = with_sql_columns(
        plants.join(components, "plant_code", "left"),
        pool_id="coalesce(pool_id, plant_code)",
    )
    pools = aggregate(
        members,
        ["pool_id"],
        pool_plant_count="count(*)",
        pool_order_count="sum(orders)",
        pool_daily_capacity="sum(greatest(capacity, 0))",
    )
    return join_skewed(members, pools, ["pool_id"]).select("plant_code", *pools.columns)
