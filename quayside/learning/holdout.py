"""Time-based holdout evaluation: test a model on the latest dates, which are excluded from training."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.runtime import snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions with the model and baseline holdout errors. An error is None if no rows could be evaluated."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def hold_out_latest_dates(orders: DataFrame) -> DataFrame:
    """Add an `is_held_out` flag for the latest 20% of distinct order dates, rounded up."""
    sorted_dates = (
        orders.select("order_date")
        .distinct()
        .selectExpr("sort_array(collect_list(order_date), false) AS dates")
    )
    cutoff_date = sorted_dates.selectExpr(
        "get(dates, int(ceil(size(dates) / 5)) - 1)"
    ).first()[0]
    return orders.withColumn("is_held_out", F.col("order_date") >= cutoff_date)


def evaluate_holdout(
    metric_name: str,
    scored: DataFrame,
    columns: list[str],
    model_loss: str,
    baseline_loss: str,
) -> Evaluation:
    """Average both Spark SQL losses over the held-out rows, log them, and return them with the selected `columns`."""
    loss_exprs = [f"{model_loss} AS model", f"{baseline_loss} AS baseline"]
    scored = snapshot(scored.selectExpr(*columns, "is_held_out", *loss_exprs))
    errors = (
        scored.filter("is_held_out").selectExpr("avg(model)", "avg(baseline)").first()
    )
    log.info("%s on held-out dates: model %s, baseline %s", metric_name, *errors)
    return Evaluation(scored.select(*columns), *errors)
