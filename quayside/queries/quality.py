"""Data quality checks for the input and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.frames import union_all
from quayside.operators import facts, orders, quality, reconciliation
from quayside.operators.dimensions import all_dimensions
from quayside.plans import stages
from quayside.plans.model import LiveModel
from quayside.plans.refresh import refresh
from quayside.queries.star import fact_warehouse_capacity_usage
from quayside.schemas import FREIGHT_RATES, SHEETS, WH_CAPACITIES, WH_COSTS
from quayside.sources.inputs import read_bronze
from quayside.sources.warehouse import Warehouse


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Store the silver, gold and optimization tables and run the fifteen final checks on them."""
    staging = refresh(
        read_bronze(spark, folder), Warehouse.temporary(spark), through="diagnostics"
    )
    return stages.run_quality_gate(staging)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing and unparseable values in every required input column."""
    bronze = read_bronze(spark, folder)
    return union_all(
        quality.input_null_profile(bronze[sheet.table], sheet) for sheet in SHEETS
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order IDs and plant codes."""
    model = LiveModel.over(spark, folder)
    plant_dfs = (
        quality.repeated_plants(model.bronze[sheet.table], sheet)
        for sheet in (WH_COSTS, WH_CAPACITIES)
    )
    return union_all(
        [
            quality.repeated_order_ids(model.typed_orders, model.silver_orders),
            *plant_dfs,
        ]
    )


def network_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return tariff lines, handling costs and capacities with invalid values."""
    model = LiveModel.over(spark, folder)
    return quality.network_rule_violations(
        *map(model.network_table, (FREIGHT_RATES, WH_COSTS, WH_CAPACITIES))
    )


def carrier_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return carriers with more than one type in the freight rates."""
    return quality.carrier_type_conflicts(
        LiveModel.over(spark, folder).network_table(FREIGHT_RATES)
    )


def invalid_option_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping options with invalid costs."""
    return quality.invalid_option_costs(LiveModel.over(spark, folder).scan_options())


def invalid_capacity_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which a plant shipped orders without a valid capacity."""
    return quality.invalid_capacity_usage(fact_warehouse_capacity_usage(spark, folder))


def capacity_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plants and dates where historical or optimized usage exceeds capacity."""
    model = LiveModel.over(spark, folder)
    historical_usage_df = facts.fact_warehouse_capacity_usage(
        model.orders, model.network.wh_capacities
    )
    return quality.capacity_breaches(historical_usage_df, model.optimized_usage)


def fact_dimension_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys in the shipment fact that have no matching dimension row."""
    model = LiveModel.over(spark, folder)
    shipments_df = model.orders.selectExpr("*", facts.DATE_KEY)
    return quality.fact_dimension_orphans(
        shipments_df, all_dimensions(model.orders, model.options, model.network)
    )


def row_count_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw order row counts across pipeline stages for each source file."""
    model = LiveModel.over(spark, folder)
    ingestion_counts_df = orders.ingestion_counts_by_file(model.typed_orders)
    return reconciliation.row_count_continuity(
        ingestion_counts_df, model.orders, model.choices, model.placements
    )
