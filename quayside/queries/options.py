"""Queries for each order's shipping options and for orders with missing options."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import choices, funnel, sketches
from quayside.operators.routing import prepare_routing
from quayside.plans import catalog, stages
from quayside.plans.model import LiveModel
from quayside.sources.warehouse import Warehouse

_RANKED_COLUMNS = (
    "order_id",
    "optimized_option_rank",
    "order_date",
    "candidate_plant_code",
    "candidate_orig_port",
    "candidate_carrier",
    "candidate_transport_mode",
    "candidate_carrier_type",
    "candidate_tpt_day_count",
    "freight_min_weight_quant",
    "freight_max_weight_quant",
    "freight_min_cost",
    "freight_rate",
    "warehouse_daily_order_capacity",
    "total_logistics_cost",
)


def valid_shipping_options(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return every feasible plant, port and tariff line combination per order, with its cost."""
    model = LiveModel.over(spark, folder)
    warehouse = Warehouse.temporary(spark)
    stages.store_shipping_options(model, warehouse)
    stages.report_missing_options(model, warehouse)
    return warehouse.read(catalog.OPTIONS)


def option_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidates and orders remaining after each network constraint."""
    model = LiveModel.over(spark, folder)
    return funnel.option_funnel(model.scan_orders(), prepare_routing(model.network))


def orders_without_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return unroutable orders with the constraint that blocks each one."""
    model = LiveModel.over(spark, folder)
    return funnel.orders_without_options(
        model.scan_orders(), prepare_routing(model.network)
    )


def orders_without_historical_option(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose historical route is not among their valid options."""
    model = LiveModel.over(spark, folder)
    return funnel.orders_without_historical_option(model.orders, model.options)


def cheapest_historical_option(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cost of each order's historical route, where that route is a valid option."""
    return choices.cheapest_historical_option(
        LiveModel.over(spark, folder).scan_options()
    )


def order_option_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the option count, candidate plants and cost range for each order."""
    return choices.order_option_summary(LiveModel.over(spark, folder).scan_options())


def least_flexible_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 orders with the fewest options."""
    return choices.least_flexible_orders(
        choices.option_cost_range(LiveModel.over(spark, folder).scan_options())
    )


def rank_options(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each order's options from best to worst."""
    options_df = LiveModel.over(spark, folder).scan_options(by_order=True)
    return choices.rank_options(options_df).selectExpr(*_RANKED_COLUMNS)


def approx_lane_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail quantiles of option costs per lane and service level."""
    return sketches.lane_cost_quantiles(LiveModel.over(spark, folder).scan_options())


def approx_carrier_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of the orders, customers and products each carrier could serve."""
    return sketches.carrier_reach(LiveModel.over(spark, folder).scan_options())
