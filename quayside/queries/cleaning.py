"""Bronze-to-silver cleaning for the order and network tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import network, orders
from quayside.plans import catalog, stages
from quayside.plans.model import LiveModel, StoredModel
from quayside.schemas import FREIGHT_RATES, LINEAGE_COLUMNS, WH_CAPACITIES, WH_COSTS
from quayside.sources.inputs import read_bronze
from quayside.sources.warehouse import Warehouse


def type_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw order rows with codes standardized and dates and numbers cast to their types."""
    return LiveModel.over(spark, folder).typed_orders


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order rows that fail silver validation, with the rejection reason."""
    return orders.rejected_orders(type_orders(spark, folder))


def bronze_to_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the validated order rows with integer IDs."""
    warehouse = Warehouse.temporary(spark)
    stages.store_silver_orders(read_bronze(spark, folder), warehouse)
    return warehouse.read(catalog.SILVER_ORDERS)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the latest complete version of each order."""
    warehouse = Warehouse.temporary(spark)
    stages.store_current_orders(LiveModel.over(spark, folder), warehouse)
    return warehouse.read(catalog.CURRENT_ORDERS)


def bronze_to_silver_network(spark: SparkSession, folder: str) -> DataFrame:
    """Store the six silver network tables and reconcile their row counts against bronze."""
    bronze = read_bronze(spark, folder)
    warehouse = Warehouse.temporary(spark)
    stages.store_silver_network(bronze, warehouse)
    quarantined_df = warehouse.read("quality.quarantined_network_rows")
    return network.reconcile_row_counts(
        bronze, quarantined_df, StoredModel(warehouse).network
    )


def clean_freight_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed, deduplicated freight rates."""
    return (
        LiveModel.over(spark, folder)
        .network_table(FREIGHT_RATES)
        .drop(*LINEAGE_COLUMNS)
    )


def clean_wh_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's current handling cost with its source lineage."""
    return LiveModel.over(spark, folder).network_table(WH_COSTS)


def clean_wh_capacities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's current daily capacity with its source lineage."""
    return LiveModel.over(spark, folder).network_table(WH_CAPACITIES)


def clean_plant_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct mappings from plants to ports, products and VMI customers."""
    return network.plant_links(read_bronze(spark, folder))
