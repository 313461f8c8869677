"""What-if analyses of the cost of capacity limits, carrier dependency, VMI restrictions and tariff gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns, union_all
from quayside.operators.allocation import CLAIM_COLUMNS, allocate_capacity
from quayside.operators.choices import historical_costs, rank_options
from quayside.operators.routing import RoutingTables, priced_routes

_LANE_KEY = ["carrier", "orig_port", "dest_port", "service_level"]


def cost_of_capacity(choices: DataFrame, allocations: DataFrame) -> DataFrame:
    """Summarize allocation outcomes and the extra cost of displaced orders per first-choice plant."""
    first_choices = choices.filter("optimized_option_rank = 1").selectExpr(
        "order_id",
        "order_date",
        "candidate_plant_code AS plant_code",
        "total_logistics_cost AS least_cost",
    )
    outcomes = allocations.selectExpr(
        "order_id", "optimized_option_rank AS rank", "total_logistics_cost"
    )
    # Only displaced and blocked orders need a date, so the rest are pre-aggregated per plant before the shuffle.
    per_day = aggregate(
        with_sql_columns(
            first_choices.join(outcomes, "order_id", "left"),
            order_date="if(rank = 1, NULL, order_date)",
        ),
        ["plant_code", "order_date"],
        first_choice_orders="count(*)",
        kept_orders="count_if(rank = 1)",
        displaced_orders="count_if(rank > 1)",
        blocked_orders="count_if(rank IS NULL)",
        extra_cost="sum(if(rank > 1, total_logistics_cost - least_cost, 0))",
    )
    sum_exprs = {column: f"sum({column})" for column in per_day.columns[2:]}
    return aggregate(
        per_day,
        ["plant_code"],
        **sum_exprs,
        constrained_days="count_if(kept_orders < first_choice_orders)",
    )


def capacity_scenarios(
    choices: DataFrame, percents: Sequence[int] = (80, 100, 125, 150, 200)
) -> DataFrame:
    """Compute coverage and cost with every plant's capacity scaled to each given percentage, rounded down.

    All scenarios share one allocation, so the requests, joined to historical costs, are shuffled and sorted once.
    """
    percents = sorted(set(percents))
    percents_expr = f"array({', '.join(f'{percent:d}' for percent in percents)})"
    capacity_requests = choices.select(*CLAIM_COLUMNS, "total_logistics_cost").join(
        historical_costs(choices).select("order_id", "historical_total_logistics_cost"),
        "order_id",
        "left",
    )
    capacity_exprs = [
        f"bigint(warehouse_daily_order_capacity) * {percent:d} DIV 100"
        for percent in percents
    ]
    allocations = with_sql_columns(
        allocate_capacity(capacity_requests, slots=capacity_exprs),
        capacity_percent=f"{percents_expr}[scenario]",
    )
    routable_count = choices.selectExpr(
        "count_if(optimized_option_rank = 1) AS routable_orders"
    )
    return aggregate(
        union_all(
            [
                allocations,
                with_sql_columns(
                    routable_count, capacity_percent=f"explode({percents_expr})"
                ),
            ]
        ),
        ["capacity_percent"],
        assigned_orders="count(optimized_option_rank)",
        first_choice_orders="count_if(optimized_option_rank = 1)",
        blocked_orders="sum(routable_orders) - count(optimized_option_rank)",
        optimized_total_cost="sum(total_logistics_cost)",
        estimated_savings="sum(historical_total_logistics_cost - total_logistics_cost)",
    )


def carrier_loss_impact(ranked_options: DataFrame) -> DataFrame:
    """Compute the impact of losing each carrier: unroutable orders and the cost of rerouting its other first choices."""
    return _loss_impact(
        ranked_options.withColumnRenamed("candidate_carrier", "carrier"), "carrier"
    )


def plant_loss_impact(options: DataFrame) -> DataFrame:
    """Compute the impact of losing each plant: unroutable orders and the cost of rerouting its other first choices.

    Only plants with positive capacity count as a first choice or a fallback. Daily utilization is ignored.
    """
    return _loss_impact(
        _rank_options_with_capacity(options).withColumnRenamed(
            "candidate_plant_code", "plant_code"
        ),
        "plant_code",
    )


def port_loss_impact(options: DataFrame) -> DataFrame:
    """Compute the impact of losing each origin port, with the same metrics and rules as `plant_loss_impact`."""
    return _loss_impact(
        _rank_options_with_capacity(options).withColumnRenamed(
            "candidate_orig_port", "orig_port"
        ),
        "orig_port",
    )


def _rank_options_with_capacity(options: DataFrame) -> DataFrame:
    return rank_options(options.filter("warehouse_daily_order_capacity > 0"))


def _loss_impact(ranked_options: DataFrame, provider_column: str) -> DataFrame:
    """Compute the impact of removing each `provider_column` value independently. Capacity is not enforced."""
    best_per_provider = aggregate(
        ranked_options,
        ["order_id", provider_column],
        rank="min(optimized_option_rank)",
        cost="min(total_logistics_cost)",
    )
    return aggregate(
        with_sql_columns(
            best_per_provider,
            next_best_cost="lead(cost) OVER (PARTITION BY order_id ORDER BY rank)",
        ),
        [provider_column],
        served_orders="count(*)",
        first_choice_orders="count_if(rank = 1)",
        stranded_orders="count_if(rank = 1 AND next_best_cost IS NULL)",
        extra_cost="coalesce(sum(next_best_cost - cost) FILTER (WHERE rank = 1), 0)",
    )


def vmi_restriction_cost(orders: DataFrame, routing: RoutingTables) -> DataFrame:
    """Return the orders excluded per VMI plant and the savings from lifting only that plant's restriction."""
    cheapest_per_plant = aggregate(
        priced_routes(orders, routing, by_order=True).withColumnRenamed(
            "candidate_plant_code", "plant_code"
        ),
        ["order_id", "plant_code", "is_customer_admitted"],
        cost="min(total_logistics_cost)",
    )
    cost_comparison = with_sql_columns(
        cheapest_per_plant,
        allowed_cost="min(if(is_customer_admitted, cost, NULL)) OVER (PARTITION BY order_id)",
    )
    return aggregate(
        union_all(
            [
                cost_comparison.filter("NOT is_customer_admitted"),
                routing.vmi_customers.select("plant_code"),
            ]
        ),
        ["plant_code"],
        barred_orders="count(cost)",
        stranded_orders="count(cost) - count(allowed_cost)",
        cheaper_orders="count_if(cost < allowed_cost)",
        forgone_savings="sum(if(cost < allowed_cost, allowed_cost - cost, 0))",
    )


def tariff_band_gaps(freight_rates: DataFrame, orders: DataFrame) -> DataFrame:
    """Find gaps between weight bands per carrier and lane, with the count and total weight of orders in each gap."""
    previous_max_weight_expr = f"""
        max(max_weight_quant) OVER (PARTITION BY {", ".join(_LANE_KEY)} ORDER BY min_weight_quant, max_weight_quant
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """
    gaps = (
        freight_rates.filter("max_weight_quant >= min_weight_quant")
        .selectExpr(
            *_LANE_KEY,
            f"{previous_max_weight_expr} AS gap_from",
            "min_weight_quant AS gap_to",
        )
        .filter("gap_from < gap_to")
    )
    orders_in_gaps = (
        orders.select(*_LANE_KEY, "weight")
        .join(gaps, _LANE_KEY)
        .filter("gap_from < weight AND weight < gap_to")
    )
    return aggregate(
        union_all([gaps, orders_in_gaps]),
        gaps.columns,
        order_count="count(weight)",
        total_weight="coalesce(sum(weight), 0)",
    )
