"""Predictions from models trained on order data."""

from pyspark.sql import DataFrame, SparkSession

from quayside.learning import demand, freight, lateness, segments
from quayside.operators.choices import cheapest_historical_option
from quayside.operators.facts import fact_order_shipment
from quayside.plans.model import LiveModel
from quayside.runtime import snapshot
from quayside.schemas import WH_CAPACITIES


def predict_late_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the late shipment probability for orders on the latest dates, training on the earlier dates."""
    return lateness.predict_late_shipment(
        snapshot(LiveModel.over(spark, folder).scan_orders())
    ).predictions


def impute_historical_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate freight for orders whose historical route has no price, and for a holdout set of priced orders."""
    model = LiveModel.over(spark, folder)
    shipments_df = snapshot(
        fact_order_shipment(model.orders, cheapest_historical_option(model.options))
    )
    return freight.impute_historical_freight(shipments_df).predictions


def forecast_plant_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each plant's orders for the latest dates and flag forecasts that exceed its capacity."""
    model = LiveModel.over(spark, folder)
    return demand.forecast_plant_demand(
        model.scan_orders(), model.network_table(WH_CAPACITIES)
    ).predictions


def customer_shipping_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's shipping profile and segment label."""
    model = LiveModel.over(spark, folder)
    return segments.segment_customers(
        segments.customer_profiles(model.orders, model.assignments)
    )
