"""Rank each order's options and reduce them to one choice per plant.

Every group here is one order's options. Group size depends on how widely one product is stocked and on
the tariff, not on the number of orders.
"""

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.functions.numbering import top_n_rows
from quayside.operators.routing import LINE_ORDER, RoutingTables, priced_routes
from quayside.sources.buckets import Buckets

# Cheapest first, then fastest. Plant and line break ties, so ranks never depend on input row order.
_OPTION_SORT_ORDER = (
    "total_logistics_cost, candidate_tpt_day_count, candidate_plant_code"
)

# Aggregate expression: an order's distinct plants as a comma-separated string, in code point order.
PLANT_LIST = "array_join(sort_array(collect_set(candidate_plant_code)), ', ')"


def eligible_options(options: DataFrame) -> DataFrame:
    """Return the assignable options: those with any non-null total cost and capacity."""
    return options.filter(
        "total_logistics_cost IS NOT NULL AND warehouse_daily_order_capacity IS NOT NULL"
    )


def rank_options(options: DataFrame) -> DataFrame:
    """Rank each order's eligible options from 1, in the order in which the assignment tries them."""
    rank_expr = f"row_number() OVER (PARTITION BY order_id ORDER BY {_OPTION_SORT_ORDER}, {', '.join(LINE_ORDER)})"
    return with_sql_columns(eligible_options(options), optimized_option_rank=rank_expr)


def plant_choices(
    orders: DataFrame, routing: RoutingTables, buckets: Buckets | None = None
) -> DataFrame:
    """Return the best option per order and candidate plant, with its rank among all of the order's options.

    An option is only ever rejected because its plant is full, so no other option at that plant can be chosen.
    The other options are summarized for downstream steps: `option_count`, and the minimum freight on the order's
    historical route in `historical_freight_cost`, which is null at every other plant.

    Sorting and shuffling these rows is the most expensive part of the model, so they reference the tariff line only
    by `line_id`. `attach_route_details` joins its details onto the allocated rows. Pass the `buckets` that the choices
    will be stored in to rank them within those buckets.
    """
    options = priced_routes(orders, routing, by_order=buckets or True).filter(
        "is_customer_admitted"
    )
    return reduce_to_plant_choices(options, buckets)


def reduce_to_plant_choices(
    options: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Compute `plant_choices` from valid options that have a `line_id`.

    With `buckets`, the options are sorted and numbered consecutively across orders. The window that resets the rank
    for each order then has to buffer only the choices, which are far fewer.
    """
    if not buckets:
        rank_expr = f"row_number() OVER (PARTITION BY order_id ORDER BY {_OPTION_SORT_ORDER}, line_id)"
        return _best_per_plant(with_sql_columns(options, rank=rank_expr))
    sorted_options = buckets.deal(options).sortWithinPartitions(
        "order_id", *_OPTION_SORT_ORDER.split(", "), "line_id"
    )
    choices = _best_per_plant(
        with_sql_columns(sorted_options, rank="monotonically_increasing_id()")
    )
    min_rank_expr = "min(optimized_option_rank) OVER (PARTITION BY order_id)"
    return with_sql_columns(
        choices,
        optimized_option_rank=f"int(optimized_option_rank - {min_rank_expr} + 1)",
    )


def _best_per_plant(ranked: DataFrame) -> DataFrame:
    group_cols = (
        "order_id",
        "order_date",
        "unit_quant",
        "weight",
        "is_vmi_customer",
        "candidate_plant_code",
        "warehouse_daily_order_capacity",
        "is_candidate_plant_vmi_restricted",
        "warehouse_handling_cost",
    )
    return aggregate(
        ranked,
        group_cols,
        optimized_option_rank="min(rank)",
        line_id="min_by(line_id, rank)",
        freight_cost="min_by(freight_cost, rank)",
        total_logistics_cost="min(total_logistics_cost)",
        option_count="count(*)",
        historical_freight_cost="min(if(is_historical_option, freight_cost, NULL))",
    )


def without_total_cost(choices: DataFrame) -> DataFrame:
    """Drop the total cost before storage. It compresses poorly, and `with_total_cost` restores it exactly."""
    return choices.drop("total_logistics_cost")


def attach_route_details(choices: DataFrame, routing: RoutingTables) -> DataFrame:
    """Replace the `line_id` of plant choices with the line's port, carrier, mode, carrier type and transit days."""
    routes = routing.lines.select(
        "line_id",
        "candidate_orig_port",
        "candidate_carrier",
        "candidate_transport_mode",
        "candidate_carrier_type",
        "candidate_tpt_day_count",
    )
    return choices.join(routes, "line_id", "left").drop("line_id")


def cheapest_historical_option(options: DataFrame) -> DataFrame:
    """Return the costs of the cheapest option, in any mode, on each order's historical route, if that route is valid.

    These options share one plant, hence one handling cost, so the three minima belong to the same option.
    """
    return aggregate(
        options.filter("is_historical_option"),
        ["order_id"],
        historical_freight_cost="min(freight_cost)",
        historical_warehouse_handling_cost="min(warehouse_handling_cost)",
        historical_total_logistics_cost="min(total_logistics_cost)",
    )


def historical_costs(choices: DataFrame) -> DataFrame:
    """Derive the `cheapest_historical_option` result from the plant choices, without rescanning the options."""
    return choices.filter("historical_freight_cost IS NOT NULL").selectExpr(
        "order_id",
        "historical_freight_cost",
        "warehouse_handling_cost AS historical_warehouse_handling_cost",
        "historical_freight_cost + warehouse_handling_cost AS historical_total_logistics_cost",
    )


def order_option_summary(options: DataFrame) -> DataFrame:
    """Return the option count, candidate plants and cost range for each order with options."""
    return aggregate(
        options,
        ["order_id"],
        valid_option_count="count(*)",
        candidate_plant_count="CAST(size(collect_set(candidate_plant_code)) AS BIGINT)",
        candidate_plants=PLANT_LIST,
        minimum_option_cost="min(total_logistics_cost)",
        maximum_option_cost="max(total_logistics_cost)",
    )


def option_cost_range(options: DataFrame) -> DataFrame:
    """Return the option count and the minimum and maximum cost for each order with options."""
    return order_option_summary(options).drop(
        "candidate_plant_count", "candidate_plants"
    )


def least_flexible_orders(cost_range: DataFrame, limit: int = 50) -> DataFrame:
    """Return the orders with the fewest options, which a network change is most likely to make unroutable."""
    return top_n_rows(cost_range, limit, ["valid_option_count", "order_id"])
