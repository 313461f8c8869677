"""Freight costs of assigned orders and potential savings from consolidation."""

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.operators.routing import freight_charge_sql, match_rate_bands

# Grouping key for a load: orders with the same date, plant, origin port, destination and service level.
_LOAD = ["order_date", "plant_code", "orig_port", "dest_port", "service_level"]


def tariff_line_usage(allocated: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the assigned order count, weight and freight cost for each tariff line, including unused lines.

    `minimum_charge_premium` is the part of the freight that is paid only because of the line's minimum charge.
    `allocated` holds the allocated plant choices, and `lines` must come from the routing tables used to build them.
    """
    with_rates = allocated.join(lines.select("line_id", "freight_rate"), "line_id")
    measures = {
        "order_count": "count(*)",
        "total_weight": "sum(weight)",
        "freight_cost": "sum(freight_cost)",
        "minimum_charge_orders": "count_if(premium > 0)",
        "minimum_charge_premium": "sum(premium)",
    }
    usage = aggregate(
        with_sql_columns(with_rates, premium="freight_cost - weight * freight_rate"),
        ["line_id"],
        **measures,
    )
    all_lines = lines.join(usage, "line_id", "left").fillna(0, list(measures))
    return all_lines.selectExpr(
        "candidate_carrier AS carrier",
        "candidate_orig_port AS orig_port",
        "dest_port",
        "freight_min_weight_quant AS min_weight_quant",
        "freight_max_weight_quant AS max_weight_quant",
        "service_level",
        "freight_min_cost AS min_cost",
        "freight_rate AS rate",
        "candidate_transport_mode AS mode_dsc",
        "candidate_tpt_day_count AS tpt_day_count",
        "candidate_carrier_type AS carrier_type",
        *measures,
    )


def consolidation_savings(assignments: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the savings from pricing each load of two or more assigned orders as one shipment.

    A load uses the cheapest line on its lane, from any carrier, whose weight band covers its total weight. Carrier,
    cost and savings are null if no line matches, and the savings are negative if shipping separately is cheaper.
    """
    orders = assignments.withColumnsRenamed(
        {"optimized_plant_code": "plant_code", "optimized_orig_port": "orig_port"}
    )
    loads = aggregate(
        orders,
        _LOAD,
        order_count="count(*)",
        # Round to the milligram so that floating-point summation order cannot move a load into another weight band.
        total_weight="round(sum(weight), 6)",
        separate_freight_cost="sum(optimized_freight_cost)",
    ).filter("order_count > 1")

    matched_rates = match_rate_bands(
        with_sql_columns(loads, candidate_orig_port="orig_port", weight="total_weight"),
        lines,
        "left",
    )
    quote_expr = f"struct({freight_charge_sql('total_weight')} AS cost, candidate_carrier AS carrier)"
    cheapest = aggregate(
        matched_rates,
        loads.columns,
        best=f"min({quote_expr}) FILTER (WHERE candidate_carrier IS NOT NULL)",
    )
    return cheapest.selectExpr(
        *loads.columns,
        "best.carrier AS consolidated_carrier",
        "best.cost AS consolidated_freight_cost",
        "separate_freight_cost - best.cost AS estimated_savings",
    )
