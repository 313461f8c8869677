"""Fact tables of the star schema: historical shipments and capacity usage, freight options, and assignments."""

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.functions.measures import date_key, rounded_ratio, savings_ratio
from quayside.operators.routing import OPTION_COLUMNS

DATE_KEY = f"{date_key('order_date')} AS date_key"

# Order attributes. Every order-level fact table except the shipment fact starts with these columns.
ORDER_COLUMNS = (
    "order_id",
    "date_key",
    "order_date",
    "customer",
    "product_id",
    "dest_port",
    "service_level",
    "unit_quant",
    "weight",
)


def fact_order_shipment(orders: DataFrame, historical_costs: DataFrame) -> DataFrame:
    """Return every current order with the estimated cost of its historical route, null if that is not a valid option."""
    return orders.join(historical_costs, "order_id", "left").selectExpr(
        "order_id",
        DATE_KEY,
        "order_date",
        "customer",
        "product_id",
        "plant_code",
        "orig_port",
        "dest_port",
        "carrier",
        "service_level",
        "unit_quant",
        "weight",
        "tpt_day_count",
        "ship_ahead_day_count",
        "ship_late_day_count",
        "historical_freight_cost",
        "historical_warehouse_handling_cost",
        "historical_total_logistics_cost",
    )


def fact_freight_cost_option(options: DataFrame) -> DataFrame:
    """Return the valid options keyed to the date dimension, without the historical early and late day counts."""
    excluded_cols = {*ORDER_COLUMNS, "ship_ahead_day_count", "ship_late_day_count"}
    detail_cols = [column for column in OPTION_COLUMNS if column not in excluded_cols]
    return options.selectExpr("*", DATE_KEY).selectExpr(*ORDER_COLUMNS, *detail_cols)


def fact_warehouse_capacity_usage(
    orders: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Compare each plant's historical daily shipments with its capacity, which they may exceed."""
    shipped = aggregate(
        orders,
        ["order_date", "plant_code"],
        order_count="count(*)",
        total_unit_quantity="sum(unit_quant)",
        total_weight="sum(weight)",
    )
    return shipped.join(capacities, "plant_code", "left").selectExpr(
        DATE_KEY,
        "order_date",
        "plant_code",
        "daily_order_capacity",
        "order_count",
        "total_unit_quantity",
        "total_weight",
        f"{rounded_ratio('order_count', 'daily_order_capacity')} AS capacity_usage_ratio",
        "daily_order_capacity - order_count AS remaining_order_capacity",
        "(order_count > daily_order_capacity) IS TRUE AS is_capacity_exceeded",
    )


def fact_optimized_order_assignment(
    assigned_routes: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return each assigned order with its optimized route, historical route and estimated savings.

    Savings can be negative, because historical shipments could exceed capacity and the assignment cannot.
    """
    with_savings = with_sql_columns(
        shipments.join(assigned_routes, "order_id"),
        estimated_savings="historical_total_logistics_cost - total_logistics_cost",
    )
    return with_savings.selectExpr(
        *ORDER_COLUMNS,
        "plant_code AS historical_plant_code",
        "orig_port AS historical_orig_port",
        "carrier AS historical_carrier",
        "tpt_day_count AS historical_tpt_day_count",
        "candidate_plant_code AS optimized_plant_code",
        "candidate_orig_port AS optimized_orig_port",
        "candidate_carrier AS optimized_carrier",
        "candidate_transport_mode AS optimized_transport_mode",
        "candidate_carrier_type AS optimized_carrier_type",
        "candidate_tpt_day_count AS optimized_tpt_day_count",
        "optimized_option_rank",
        "optimized_option_rank = 1 AS is_lowest_cost_option",
        "is_vmi_customer",
        "is_candidate_plant_vmi_restricted",
        "warehouse_daily_order_capacity AS optimized_warehouse_daily_order_capacity",
        "historical_freight_cost",
        "historical_warehouse_handling_cost",
        "historical_total_logistics_cost AS historical_total_cost",
        "freight_cost AS optimized_freight_cost",
        "warehouse_handling_cost AS optimized_warehouse_handling_cost",
        "total_logistics_cost AS optimized_total_cost",
        "estimated_savings",
        f"{savings_ratio('estimated_savings', 'historical_total_logistics_cost')} AS savings_percentage",
    )
