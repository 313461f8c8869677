"""Top-down forecasting of daily orders per plant.

A single plant's daily volume is too low to show a pattern, so weekly seasonality and trend are estimated for
the whole network, and the forecast is allocated to plants by their share of orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.learning.holdout import (
    Evaluation,
    evaluate_holdout,
    hold_out_latest_dates,
)
from quayside.runtime import snapshot

# Days with more than twice or less than half their weekday's median orders are outliers, excluded from the trend fit.
_EVENT_FACTOR = 2
_MIN_DAYS_FOR_TREND = 28


def forecast_plant_demand(orders: DataFrame, capacities: DataFrame) -> Evaluation:
    """Forecast the held-out dates for every plant seen in training, and flag days expected to exceed its capacity.

    The metric is the mean squared error of the order count; the baseline is the plant's daily mean in training.
    """
    plant_day_keys = ["order_date", "plant_code"]
    counts = aggregate(orders, plant_day_keys, actual_orders="count(*)")
    counts = hold_out_latest_dates(snapshot(counts))
    network_totals = snapshot(
        aggregate(counts, ["order_date", "is_held_out"], orders="sum(actual_orders)")
    )
    plant_totals = aggregate(
        counts.filter("NOT is_held_out"),
        ["plant_code"],
        training_orders="sum(actual_orders)",
    )

    # The number of held-out dates is small, so collect them into one array and explode it for each plant.
    network_forecast = (
        _forecast_network_demand(network_totals)
        .selectExpr("collect_list(struct(*))")
        .scalar()
    )
    plant_days = plant_totals.join(capacities, "plant_code", "left").select(
        "*", F.inline(network_forecast)
    )
    plant_days = plant_days.join(
        counts.drop("is_held_out"), plant_day_keys, "left"
    ).fillna(0, ["actual_orders"])
    forecast = with_sql_columns(
        plant_days, forecast_orders="training_orders * expected_share"
    )
    return evaluate_holdout(
        "squared error of the daily orders",
        with_sql_columns(
            forecast,
            is_overload_expected="(forecast_orders > daily_order_capacity) IS TRUE",
        ),
        [
            *plant_day_keys,
            "actual_orders",
            "forecast_orders",
            "daily_order_capacity",
            "is_overload_expected",
        ],
        model_loss="pow(forecast_orders - actual_orders, 2)",
        baseline_loss="pow(training_orders / training_days - actual_orders, 2)",
    )


def _forecast_network_demand(network_totals: DataFrame) -> DataFrame:
    """Forecast the orders on each held-out date as a share of total training orders."""
    weekday_median_expr = (
        "median(if(is_held_out, NULL, orders)) OVER (PARTITION BY weekday(order_date))"
    )
    days = with_sql_columns(
        network_totals, usual=weekday_median_expr, day="unix_date(order_date)"
    )
    level_expr = (
        f"if(abs(ln(orders / usual)) <= ln({_EVENT_FACTOR}), orders / usual, NULL)"
    )
    trend_fit = aggregate(
        days.filter("NOT is_held_out"),
        [],
        days="count(*)",
        orders="sum(orders)",
        mean_level=f"regr_avgy({level_expr}, day)",
        mean_day=f"regr_avgx({level_expr}, day)",
        slope=f"if(regr_count({level_expr}, day) >= {_MIN_DAYS_FOR_TREND}, regr_slope({level_expr}, day), 0)",
    )
    trend_expr = "greatest(fit.mean_level + fit.slope * (day - fit.mean_day), 0)"
    return (
        days.filter("is_held_out")
        .withColumn("fit", trend_fit.select(F.struct("*")).scalar())
        .selectExpr(
            "order_date",
            "is_held_out",
            "fit.days AS training_days",
            f"round({trend_expr}, 6) * coalesce(usual, try_divide(fit.orders, fit.days)) / fit.orders AS expected_share",
        )
    )
