"""What-if analyses of the network."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import freight, optimality, pools, scenarios
from quayside.operators.allocation import CLAIM_COLUMNS, allocate_capacity
from quayside.operators.choices import rank_options
from quayside.operators.routing import prepare_routing
from quayside.plans.model import LiveModel
from quayside.schemas import FREIGHT_RATES


def cost_of_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of orders displaced by each plant's capacity limit and the cost of rerouting them."""
    model = LiveModel.over(spark, folder)
    return scenarios.cost_of_capacity(model.choices, model.picks)


def capacity_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute assignment coverage and cost at 80% to 200% of current capacity."""
    return scenarios.capacity_scenarios(LiveModel.over(spark, folder).choices)


def carrier_loss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the unroutable orders and added cost from losing each carrier."""
    return scenarios.carrier_loss_impact(
        rank_options(LiveModel.over(spark, folder).scan_options(by_order=True))
    )


def plant_loss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the unroutable orders and added cost from an outage at each plant."""
    return scenarios.plant_loss_impact(
        LiveModel.over(spark, folder).scan_options(by_order=True)
    )


def port_loss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the unroutable orders and added cost from closing each origin port."""
    return scenarios.port_loss_impact(
        LiveModel.over(spark, folder).scan_options(by_order=True)
    )


def vmi_restriction_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost of each plant's VMI restriction to the customers it excludes."""
    model = LiveModel.over(spark, folder)
    return scenarios.vmi_restriction_cost(
        model.scan_orders(), prepare_routing(model.network)
    )


def tariff_band_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps between weight bands and the historical orders that fall within them."""
    model = LiveModel.over(spark, folder)
    return scenarios.tariff_band_gaps(
        model.network_table(FREIGHT_RATES), model.scan_orders()
    )


def tariff_line_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize assigned orders and freight per tariff line, including the cost added by its minimum charge."""
    model = LiveModel.over(spark, folder)
    assigned_df = allocate_capacity(
        model.choices.select(*CLAIM_COLUMNS, "line_id", "weight", "freight_cost")
    )
    return freight.tariff_line_usage(assigned_df, model.routing.lines)


def consolidation_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the savings from consolidating assigned orders with the same date, plant, lane and service level."""
    model = LiveModel.over(spark, folder)
    return freight.consolidation_savings(model.assignments, model.routing.lines)


def capacity_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Find independent groups of plants that can fulfill each other's orders."""
    return pools.capacity_pools(
        LiveModel.over(spark, folder).scan_options(by_order=True)
    )


def greedy_optimality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap between the greedy and optimal assignments for each date."""
    model = LiveModel.over(spark, folder)
    return optimality.greedy_optimality_gap(
        model.orders, model.choices, model.placements
    )
