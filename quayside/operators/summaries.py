"""Cost, savings, capacity and service summaries for reporting. Every `*_percentage` is a fraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns, join_skewed
from quayside.functions.measures import rounded_ratio, truncated_mean, year_month

ROUTE_KEY = (
    "optimized_plant_code",
    "optimized_orig_port",
    "dest_port",
    "optimized_carrier",
    "optimized_transport_mode",
    "service_level",
)

_VOLUME_AGGREGATES = {
    "optimized_order_count": "count(*)",
    "total_unit_quantity": "sum(unit_quant)",
    "total_weight": "sum(weight)",
}
# Optimized cost covers all orders, while historical cost and savings cover only orders with a historical cost.
# Savings are therefore not the difference between the two totals.
_COST_AGGREGATES = {
    "historical_total_cost": "sum(historical_total_cost)",
    "optimized_total_cost": "sum(optimized_total_cost)",
    "estimated_savings": "sum(estimated_savings)",
    "savings_percentage": "try_divide(sum(estimated_savings), sum(historical_total_cost))",
}


def carrier_cost_summary(assignments: DataFrame) -> DataFrame:
    """Summarize volume, cost and savings per assigned carrier, carrier type and transport mode."""
    group_keys = [
        "optimized_carrier",
        "optimized_carrier_type",
        "optimized_transport_mode",
    ]
    return aggregate(
        assignments,
        group_keys,
        **_VOLUME_AGGREGATES,
        **_COST_AGGREGATES,
        average_optimized_order_cost="avg(optimized_total_cost)",
    )


def customer_savings_summary(assignments: DataFrame) -> DataFrame:
    """Summarize cost and savings per customer, with both cost-weighted and unweighted mean savings percentages."""
    return aggregate(
        assignments,
        ["customer"],
        optimized_order_count="count(*)",
        **_COST_AGGREGATES,
        average_order_savings_percentage="avg(savings_percentage)",
    )


def route_cost_summary(assignments: DataFrame) -> DataFrame:
    """Summarize volume, mean transit time (truncated to whole days), cost and savings per assigned route."""
    mean_transit_expr = truncated_mean("optimized_tpt_day_count")
    return aggregate(
        assignments,
        ROUTE_KEY,
        **_VOLUME_AGGREGATES,
        average_optimized_tpt_day_count=mean_transit_expr,
        **_COST_AGGREGATES,
    )


def warehouse_capacity_summary(usage: DataFrame) -> DataFrame:
    """Summarize demand, utilization and remaining capacity per plant over all dates, including idle days."""
    sum_columns = (
        "candidate_order_count",
        "optimized_order_count",
        "unassigned_candidate_order_count",
        "assigned_elsewhere_candidate_order_count",
        "optimized_total_unit_quantity",
        "optimized_total_weight",
    )
    return aggregate(
        usage,
        ["plant_code"],
        active_date_count="count(*)",
        **{column: f"sum({column})" for column in sum_columns},
        average_daily_order_capacity=truncated_mean("daily_order_capacity"),
        average_optimized_capacity_usage_ratio=_exact_mean_sql(
            "optimized_capacity_usage_ratio"
        ),
        average_candidate_capacity_pressure_ratio=_exact_mean_sql(
            "candidate_capacity_pressure_ratio"
        ),
        total_remaining_order_capacity="sum(remaining_order_capacity)",
        capacity_exceeded_day_count="count_if(is_capacity_exceeded)",
    )


def _exact_mean_sql(ratio_column: str) -> str:
    """Return SQL for the mean of four-decimal ratios, summed as exact decimals so ties hold in any summation order."""
    return f"try_divide(double(sum(CAST({ratio_column} AS DECIMAL(18, 4)))), count({ratio_column}))"


def selected_rank_distribution(assignments: DataFrame) -> DataFrame:
    """Return the count and share of assigned orders per selected option rank."""
    per_rank = aggregate(
        assignments, ["optimized_option_rank"], optimized_order_count="count(*)"
    )
    total_assigned = per_rank.agg(F.sum("optimized_order_count")).scalar()
    share_expr = rounded_ratio("optimized_order_count", "assigned")
    return with_sql_columns(
        per_rank.withColumn("assigned", total_assigned),
        optimized_order_percentage=share_expr,
    ).drop("assigned")


def savings_rollup(assignments: DataFrame) -> DataFrame:
    """Build a cost and savings cube by month, service level and mode for orders with a historical cost."""
    dimensions = ["year_month", "service_level", "optimized_transport_mode"]
    cost_sums = {
        column: f"sum({column})"
        for column in (
            "historical_total_cost",
            "optimized_total_cost",
            "estimated_savings",
        )
    }
    comparable_orders = with_sql_columns(
        assignments.filter("historical_total_cost IS NOT NULL"),
        year_month=year_month("order_date"),
    )
    # Each row expands into eight grouping sets, so pre-aggregate orders by customer.
    per_customer = aggregate(
        comparable_orders,
        [*dimensions, "customer"],
        orders="count(*)",
        tpt_change="sum(optimized_tpt_day_count) - sum(historical_tpt_day_count)",
        **cost_sums,
    )
    # Unlike `cube`, `explode` preserves the partitioning by customer, so the next aggregation needs no shuffle.
    exploded = with_sql_columns(
        per_customer.repartition("customer"),
        subset=f"explode(sequence(0, {2 ** len(dimensions) - 1}))",
    )
    masked = with_sql_columns(
        exploded,
        **{
            column: f"if(getbit(subset, {bit}) = 1, {column}, NULL)"
            for bit, column in enumerate(dimensions)
        },
    )
    group_keys = ["subset", *dimensions]
    customer_subtotals = aggregate(
        masked,
        [*group_keys, "customer"],
        orders="sum(orders)",
        tpt_change="sum(tpt_change)",
        **cost_sums,
    )
    totals = aggregate(
        customer_subtotals,
        group_keys,
        orders_compared="sum(orders)",
        customer_count="count(customer)",
        **_COST_AGGREGATES,
        average_tpt_change="sum(tpt_change) / sum(orders)",
    )
    return totals.drop("subset").fillna("all", dimensions)


def plant_shift_matrix(shipments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Summarize orders by historical and optimized plant. Unassigned orders have a null optimized plant."""
    optimized = allocations.selectExpr(
        "order_id",
        "candidate_plant_code AS optimized_plant_code",
        "candidate_carrier",
        "total_logistics_cost",
    )
    historical = shipments.withColumnRenamed("plant_code", "historical_plant_code")
    shifts = aggregate(
        historical.join(optimized, "order_id", "left"),
        ["historical_plant_code", "optimized_plant_code"],
        order_count="count(*)",
        total_weight="sum(weight)",
        carrier_changes="count_if(candidate_carrier != carrier)",
        estimated_savings="sum(historical_total_logistics_cost - total_logistics_cost)",
    )
    plant_totals = aggregate(
        historical, ["historical_plant_code"], plant_orders="count(*)"
    )
    shifts_with_totals = join_skewed(shifts, plant_totals, ["historical_plant_code"])
    return with_sql_columns(
        shifts_with_totals, share_of_plant="order_count / plant_orders"
    ).drop("plant_orders")


def assignment_changes(
    orders: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare each order's route and cost across two assignments and classify the change."""
    route_columns = ("plant_code", "orig_port", "carrier", "transport_mode")
    rename_map = {
        f"optimized_{column}": f"previous_{column}"
        for column in (*route_columns, "total_cost")
    }
    change_type_expr = f"""
        CASE WHEN previous_plant_code IS NULL AND optimized_plant_code IS NULL THEN 'STILL_UNASSIGNED'
             WHEN previous_plant_code IS NULL THEN 'GAINED'
             WHEN optimized_plant_code IS NULL THEN 'LOST'
             WHEN {" OR ".join(f"previous_{column} != optimized_{column}" for column in route_columns)} THEN 'REROUTED'
             WHEN previous_total_cost != optimized_total_cost THEN 'REPRICED'
             ELSE 'UNCHANGED' END
    """
    return (
        orders.select("order_id", "order_date")
        .join(
            before.select("order_id", *rename_map).withColumnsRenamed(rename_map),
            "order_id",
            "left",
        )
        .join(after.select("order_id", *rename_map), "order_id", "left")
        .selectExpr(
            "order_id",
            "order_date",
            f"{change_type_expr} AS change_type",
            *rename_map.values(),
            *rename_map,
        )
    )


def carrier_punctuality(orders: DataFrame) -> DataFrame:
    """Summarize late and early shipments and exact p95 transit days per carrier, service level and month.

    The percentile is computed from a histogram of transit days to avoid sorting each group's orders.
    """
    group_keys = ["carrier", "service_level", "year_month"]
    histogram = aggregate(
        with_sql_columns(orders, year_month=year_month("order_date")),
        [*group_keys, "tpt_day_count"],
        orders="count(*)",
        late="count_if(ship_late_day_count > 0)",
        early="count_if(ship_ahead_day_count > 0)",
        days_late="sum(ship_late_day_count)",
    )
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    p95_condition = f"100 * sum(orders) OVER ({partition_clause} ORDER BY tpt_day_count) >= 95 * sum(orders) OVER ({partition_clause})"
    return aggregate(
        with_sql_columns(histogram, covers_95_percent=p95_condition),
        group_keys,
        order_count="sum(orders)",
        late_orders="sum(late)",
        early_orders="sum(early)",
        on_time_share="sum(orders - late) / sum(orders)",
        average_late_days="try_divide(sum(days_late), sum(late))",
        p95_tpt_day_count="min(tpt_day_count) FILTER (WHERE covers_95_percent)",
    )
