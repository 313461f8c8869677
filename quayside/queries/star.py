"""Dimension and fact tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import dimensions, facts, quality
from quayside.plans import catalog, stages
from quayside.plans.model import LiveModel
from quayside.schemas import (
    FREIGHT_RATES,
    PRODUCTS_PER_PLANT,
    VMI_CUSTOMERS,
    WH_CAPACITIES,
)
from quayside.sources.warehouse import Warehouse, unqualified_name


def silver_to_gold_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the eight dimensions and list their members."""
    warehouse = Warehouse.temporary(spark)
    stages.store_dimensions(LiveModel.over(spark, folder), warehouse)
    return quality.dimension_members(
        {
            unqualified_name(table): warehouse.read(table)
            for table in catalog.DIMENSION_TABLES
        }
    )


def silver_to_gold_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three gold fact tables and return the shipments with their historical costs."""
    warehouse = Warehouse.temporary(spark)
    stages.store_facts(LiveModel.over(spark, folder), warehouse)
    return warehouse.read(catalog.SHIPMENTS)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the distinct order dates."""
    return dimensions.dim_date(LiveModel.over(spark, folder).scan_orders())


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from products that are ordered or stocked."""
    model = LiveModel.over(spark, folder)
    return dimensions.dim_product(
        model.scan_orders(), model.network_table(PRODUCTS_PER_PLANT)
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with a vendor-managed inventory (VMI) flag."""
    model = LiveModel.over(spark, folder)
    return dimensions.dim_customer(
        model.scan_orders(), model.network_table(VMI_CUSTOMERS)
    )


def dim_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Build the plant dimension with handling cost and daily capacity."""
    model = LiveModel.over(spark, folder)
    return dimensions.dim_plant(model.scan_options(), model.network)


def dim_port(spark: SparkSession, folder: str) -> DataFrame:
    """Build the port dimension with each port's origin and destination roles."""
    return dimensions.dim_port(LiveModel.over(spark, folder).scan_options())


def dim_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the carrier dimension with carrier types from the freight rates."""
    model = LiveModel.over(spark, folder)
    return dimensions.dim_carrier(
        model.scan_orders(), model.network_table(FREIGHT_RATES)
    )


def dim_transport_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transport mode dimension from the freight rates."""
    return dimensions.dim_transport_mode(
        LiveModel.over(spark, folder).network_table(FREIGHT_RATES)
    )


def dim_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Build the service level dimension from the orders and freight rates."""
    model = LiveModel.over(spark, folder)
    return dimensions.dim_service_level(
        model.scan_orders(), model.network_table(FREIGHT_RATES)
    )


def fact_freight_cost_option(spark: SparkSession, folder: str) -> DataFrame:
    """Return every priced shipping option with its date dimension key."""
    return facts.fact_freight_cost_option(LiveModel.over(spark, folder).scan_options())


def fact_warehouse_capacity_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each plant's historical daily shipments with its capacity."""
    model = LiveModel.over(spark, folder)
    return facts.fact_warehouse_capacity_usage(
        model.scan_orders(), model.network_table(WH_CAPACITIES)
    )
