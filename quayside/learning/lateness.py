"""Predict the probability that an order ships late, using features available at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.learning.additive import predict_with_additive_model
from quayside.learning.holdout import (
    Evaluation,
    evaluate_holdout,
    hold_out_latest_dates,
)

_EFFECTS = [["carrier"], ["service_level"], ["dest_port"], ["weekday"]]


def predict_late_shipment(orders: DataFrame) -> Evaluation:
    """Fit a logistic regression on the earlier dates and score the held-out orders.

    The metric is the mean squared error (Brier score); the baseline is the carrier's late shipment rate.
    """
    examples = with_sql_columns(
        hold_out_latest_dates(orders),
        is_late="ship_late_day_count > 0",
        known_outcome="if(is_held_out, NULL, int(ship_late_day_count > 0))",
        weekday="weekday(order_date)",
        log_weight="rint(2 * log2(weight)) / 2",
    )
    scored = predict_with_additive_model(
        examples, "known_outcome", _EFFECTS, "log_weight", "binomial", untrained=0.5
    )

    carrier_late_rates = aggregate(
        examples, ["carrier"], late_share="avg(known_outcome)"
    )
    overall_late_rate = examples.selectExpr("avg(known_outcome)").scalar()
    baseline = carrier_late_rates.withColumn(
        "late_share", F.coalesce("late_share", overall_late_rate)
    )
    held_out = scored.filter("is_held_out").join(baseline, "carrier")
    return evaluate_holdout(
        "squared error of the late probability",
        held_out.withColumnRenamed("prediction", "late_probability"),
        ["order_id", "order_date", "is_late", "late_probability"],
        model_loss="pow(late_probability - int(is_late), 2)",
        baseline_loss="pow(late_share - int(is_late), 2)",
    )
