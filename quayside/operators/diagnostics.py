"""Assignment diagnostics: capacity usage, reasons for unassigned orders, and cost savings.

An `assignments` argument accepts any table with one `order_id` and its `optimized_plant_code` per assigned
order, so the same rules can evaluate the greedy assignment, historical shipments or an external plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import (
    aggregate,
    with_sql_columns,
    join_skewed,
    union_all,
)
from quayside.functions.measures import rounded_ratio, savings_ratio
from quayside.operators.choices import PLANT_LIST
from quayside.operators.facts import DATE_KEY, ORDER_COLUMNS

# Reason codes for unassigned orders.
NO_VALID_OPTIONS = "NO_VALID_OPTIONS_AFTER_NETWORK_CONSTRAINTS"
POTENTIAL_GREEDY_ISSUE = "POTENTIAL_GREEDY_ISSUE"
CAPACITY_BLOCKED = "CAPACITY_BLOCKED"
REVIEW_REQUIRED = "REVIEW_REQUIRED"
REASONS = (NO_VALID_OPTIONS, POTENTIAL_GREEDY_ISSUE, CAPACITY_BLOCKED, REVIEW_REQUIRED)

_UNASSIGNED_REASON = f"""
    CASE WHEN valid_option_count = 0 THEN '{NO_VALID_OPTIONS}'
         WHEN available_candidate_plant_count > 0 THEN '{POTENTIAL_GREEDY_ISSUE}'
         WHEN full_candidate_plant_count = candidate_plant_count THEN '{CAPACITY_BLOCKED}'
         ELSE '{REVIEW_REQUIRED}' END
"""
_PLANT_DAY_STATUS = f"""
    CASE WHEN remaining < 0 THEN 'CAPACITY_EXCEEDED'
         WHEN candidates = 0 THEN 'NO_CANDIDATE_DEMAND'
         WHEN remaining = 0 THEN if(unassigned > 0, 'CAPACITY_BOTTLENECK', 'FULLY_USED')
         WHEN candidates <= daily_order_capacity THEN 'UNDER_USED_CANDIDATE_DEMAND_BELOW_CAPACITY'
         WHEN unassigned > 0 THEN 'REVIEW_UNUSED_CAPACITY_WITH_UNASSIGNED_CANDIDATES'
         WHEN elsewhere > 0 THEN 'UNDER_USED_NOT_COST_PREFERRED'
         ELSE '{REVIEW_REQUIRED}' END
"""


def plant_date_grid(orders: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the cross product of order dates and plants with a non-null capacity.

    The number of distinct dates is bounded, so they are collected into one array and exploded for each plant row.
    """
    dates = (
        orders.select("order_date")
        .distinct()
        .agg(F.collect_list("order_date"))
        .scalar()
    )
    plants_with_capacity = plants.filter("daily_order_capacity IS NOT NULL")
    return plants_with_capacity.select(
        F.explode(dates).alias("order_date"), "plant_code", "daily_order_capacity"
    )


def fact_optimized_capacity_usage(
    grid: DataFrame, choices: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return candidate demand, assigned orders and capacity status for each plant and date in the grid."""
    claims = choices.join(
        assignments.select("order_id", "optimized_plant_code"), "order_id", "left"
    )
    measures = {
        "candidates": "count(*)",
        "assigned": "count_if(optimized_plant_code = plant_code)",
        "unassigned": "count_if(optimized_plant_code IS NULL)",
        "assigned_units": "sum(unit_quant) FILTER (WHERE optimized_plant_code = plant_code)",
        "assigned_weight": "sum(weight) FILTER (WHERE optimized_plant_code = plant_code)",
    }
    key_cols = ["order_date", "plant_code"]
    demand = aggregate(
        claims.withColumnRenamed("candidate_plant_code", "plant_code"),
        key_cols,
        **measures,
    )
    plant_days = grid.join(demand, key_cols, "left").fillna(0, list(measures))
    usage = with_sql_columns(
        plant_days,
        remaining="daily_order_capacity - assigned",
        elsewhere="candidates - assigned - unassigned",
    )
    return usage.selectExpr(
        DATE_KEY,
        *key_cols,
        "daily_order_capacity",
        "candidates AS candidate_order_count",
        "assigned AS optimized_order_count",
        "unassigned AS unassigned_candidate_order_count",
        "elsewhere AS assigned_elsewhere_candidate_order_count",
        "assigned_units AS optimized_total_unit_quantity",
        "assigned_weight AS optimized_total_weight",
        f"{rounded_ratio('assigned', 'daily_order_capacity')} AS optimized_capacity_usage_ratio",
        f"{rounded_ratio('candidates', 'daily_order_capacity')} AS candidate_capacity_pressure_ratio",
        "remaining AS remaining_order_capacity",
        "remaining < 0 AS is_capacity_exceeded",
        f"{_PLANT_DAY_STATUS} AS capacity_diagnostic_status",
    )


def unassigned_orders(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return all unassigned orders (or shipments) with their historical route."""
    unassigned = (
        orders.join(assignments, "order_id", "left_anti")
        .drop("date_key")
        .selectExpr("*", DATE_KEY)
    )
    return unassigned.selectExpr(
        *ORDER_COLUMNS,
        "plant_code AS historical_plant_code",
        "orig_port AS historical_orig_port",
        "carrier AS historical_carrier",
    )


def candidate_capacity_status(choices: DataFrame, usage: DataFrame) -> DataFrame:
    """Summarize each order's options and candidate plants, counting the plants that end the day full or available."""
    remaining_capacity = usage.selectExpr(
        "order_date", "plant_code AS candidate_plant_code", "remaining_order_capacity"
    )
    return aggregate(
        join_skewed(
            choices, remaining_capacity, ["order_date", "candidate_plant_code"], "left"
        ),
        ["order_id"],
        valid_option_count="sum(option_count)",
        candidate_plant_count="count(*)",
        candidate_plants=PLANT_LIST,
        full_candidate_plant_count="count_if(remaining_order_capacity <= 0)",
        available_candidate_plant_count="count_if(remaining_order_capacity > 0)",
        minimum_available_option_cost="min(total_logistics_cost)",
    )


def fact_unassigned_order_diagnostic(
    orders: DataFrame, choices: DataFrame, assignments: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return each unassigned order with a reason code, such as no valid options or all candidate plants full."""
    status = candidate_capacity_status(
        choices.join(assignments, "order_id", "left_anti"), usage
    )
    default_counts = {
        column: 0 for column in status.columns if column.endswith("_count")
    }
    unassigned = (
        unassigned_orders(orders, assignments)
        .join(status, "order_id", "left")
        .fillna({**default_counts, "candidate_plants": "NO_CANDIDATE_PLANTS"})
    )
    return with_sql_columns(unassigned, constraint_diagnostic_reason=_UNASSIGNED_REASON)


def fact_cost_comparison(
    shipments: DataFrame, choices: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return one row with coverage counts, plus cost totals over the assigned orders that have a historical cost."""
    optimized_costs = assignments.selectExpr(
        "order_id", "optimized_total_cost AS optimized"
    )
    historical_costs = shipments.selectExpr(
        "order_id", "historical_total_logistics_cost AS historical"
    )
    orders = historical_costs.join(optimized_costs, "order_id", "left")
    routable = choices.filter("optimized_option_rank = 1").selectExpr(
        "true AS has_options"
    )
    totals = aggregate(
        union_all([orders, routable]),
        [],
        orders="count(order_id)",
        routable="count(has_options)",
        assigned="count(optimized)",
        compared="count(historical, optimized)",
        historical="sum(historical) FILTER (WHERE optimized IS NOT NULL)",
        optimized="sum(optimized) FILTER (WHERE historical IS NOT NULL)",
    )
    return totals.selectExpr(
        "'assigned_orders_with_historical_and_optimized_cost' AS comparison_scope",
        "orders AS historical_order_count",
        "routable AS orders_with_valid_options",
        "assigned AS orders_with_optimized_assignment",
        "orders - assigned AS orders_unassigned_under_constraints",
        "compared AS orders_compared",
        "assigned - compared AS orders_without_historical_cost",
        f"{rounded_ratio('assigned', 'orders')} AS assignment_coverage_percentage",
        "historical AS historical_total_cost",
        "optimized AS optimized_total_cost",
        "historical - optimized AS estimated_savings",
        f"{savings_ratio('historical - optimized', 'historical')} AS savings_percentage",
    )


_COVERAGE_METRICS = {
    "historical_order_count": "count(is_order)",
    "optimized_order_count": "count(is_assigned)",
    "unassigned_order_count": "count(is_order) - count(is_assigned)",
    "assignment_coverage_percentage": rounded_ratio(
        "count(is_assigned)", "count(is_order)"
    ),
}


def assignment_coverage(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row with the total, assigned and unassigned order counts and the assigned fraction."""
    return aggregate(_union_order_flags(orders, assignments), [], **_COVERAGE_METRICS)


def optimization_metrics(
    orders: DataFrame, assignments: DataFrame, diagnostic: DataFrame
) -> DataFrame:
    """Return coverage metrics and unassigned order counts by reason, as rows of `metric_name` and `metric_value`."""
    metrics = {
        **_COVERAGE_METRICS,
        "capacity_blocked_order_count": f"count_if(reason = '{CAPACITY_BLOCKED}')",
        "no_valid_option_order_count": f"count_if(reason = '{NO_VALID_OPTIONS}')",
        "potential_greedy_issue_order_count": f"count_if(reason = '{POTENTIAL_GREEDY_ISSUE}')",
    }
    reasons = diagnostic.selectExpr("constraint_diagnostic_reason AS reason")
    combined = union_all([_union_order_flags(orders, assignments), reasons])
    totals = aggregate(
        combined, [], **{name: f"double({metric})" for name, metric in metrics.items()}
    )
    return totals.unpivot([], None, "metric_name", "metric_value")


def _union_order_flags(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    return union_all(
        [
            orders.selectExpr("true AS is_order"),
            assignments.selectExpr("true AS is_assigned"),
        ]
    )


def historical_placements(choices: DataFrame) -> DataFrame:
    """Assign each order with a valid historical route to its historical plant, ignoring capacity."""
    historical = choices.filter("historical_freight_cost IS NOT NULL")
    return historical.selectExpr(
        "order_id", "candidate_plant_code AS optimized_plant_code"
    )


def findings_by_date(usage: DataFrame, diagnostic: DataFrame) -> DataFrame:
    """Count plants by status and unassigned orders by reason for each date."""
    findings = union_all(
        [
            usage.selectExpr(
                "order_date",
                "'plant' AS subject",
                "capacity_diagnostic_status AS finding",
            ),
            diagnostic.selectExpr(
                "order_date",
                "'order' AS subject",
                "constraint_diagnostic_reason AS finding",
            ),
        ]
    )
    return aggregate(findings, findings.columns, finding_count="count(*)")
