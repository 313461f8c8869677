"""Impute freight costs for orders whose actual route is missing from the tariff, by training on priced orders."""

import sys

from pyspark.sql import DataFrame

from quayside.functions.frames import with_sql_columns
from quayside.learning.additive import predict_with_additive_model
from quayside.learning.holdout import (
    Evaluation,
    evaluate_holdout,
    hold_out_latest_dates,
)

# Tariff factors are multiplicative, so they are additive in log cost per kilogram. Minimum charges vary by
# carrier and affect only light parcels, hence the interaction between carrier and size class.
_EFFECTS = [
    ["log_weight"],
    ["carrier", "service_level"],
    ["carrier", "size_class"],
    ["origin", "dest_port"],
    ["carrier"],
    ["service_level"],
]


def impute_historical_freight(shipments: DataFrame) -> Evaluation:
    """Estimate the freight cost of all unpriced orders, and of held-out priced orders for evaluation.

    The metric is the mean absolute error against the priced cost; the baseline is the median training cost.
    """
    examples = with_sql_columns(
        hold_out_latest_dates(shipments),
        known_cost="if(is_held_out, NULL, historical_freight_cost)",
        origin="coalesce(orig_port, 'unknown')",
        log_weight="rint(2 * log2(weight)) / 2",
        size_class="floor(log2(weight) / 2)",
    )
    # A non-positive cost is a tariff error. Its logarithm is null, which excludes the row from training.
    examples = with_sql_columns(examples, log_rate="ln(known_cost) - ln(weight)")
    scored = predict_with_additive_model(
        examples, "log_rate", _EFFECTS, "log_weight", "gaussian", untrained=0.0
    )

    estimates = with_sql_columns(
        scored.filter("known_cost IS NULL"),
        role="if(historical_freight_cost IS NULL, 'unpriced', 'held_out')",
        predicted_freight_cost=f"least(exp(prediction + ln(weight)), {sys.float_info.max}D)",
    )
    return evaluate_holdout(
        "absolute error of the freight estimate",
        estimates.withColumn(
            "median_cost",
            examples.selectExpr("approx_percentile(known_cost, 0.5)").scalar(),
        ),
        ["order_id", "role", "historical_freight_cost", "predicted_freight_cost"],
        model_loss="abs(predicted_freight_cost - historical_freight_cost)",
        baseline_loss="abs(median_cost - historical_freight_cost)",
    )
