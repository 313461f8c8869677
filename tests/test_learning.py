"""Check that the models outperform their baselines on holdout dates without data leakage."""

import numpy as np
import pytest
from quayside.functions.frames import with_sql_columns
from quayside.learning import additive
from quayside.learning.additive import predict_with_additive_model
from quayside.learning.demand import forecast_plant_demand
from quayside.learning.freight import impute_historical_freight
from quayside.learning.holdout import hold_out_latest_dates
from quayside.learning.lateness import predict_late_shipment
from quayside.learning.segments import segment_customers
from quayside.plans.model import LiveModel
from quayside.queries import predictions, sql
from quayside.runtime import snapshot
from tests.support.compare import values
from tests.support.tables import make_bronze_dfs, make_order


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return LiveModel.over(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def shipments(model):
    return snapshot(hold_out_latest_dates(model.shipments))


@pytest.fixture(scope="module")
def past(shipments):
    return shipments.where("NOT is_held_out").toPandas()


@pytest.mark.parametrize(("days", "held_out"), [(1, 1), (5, 1), (6, 2), (15, 3)])
def test_holds_out_latest_20_percent_of_dates(spark, days, held_out):
    orders_df = spark.range(2 * days).selectExpr(
        f"date_add('2024-01-01', int(pow(id % {days}, 2))) AS order_date"
    )
    holdout_flags = values(hold_out_latest_dates(orders_df).distinct())
    assert [is_held_out for _, is_held_out in holdout_flags] == [False] * (
        days - held_out
    ) + [True] * held_out


def test_lateness_model_beats_carrier_late_rate_without_leakage(shipments, past):
    result = predict_late_shipment(shipments)
    scored_pdf = result.predictions.join(shipments, "order_id").toPandas()
    baseline = scored_pdf.carrier.map(
        (past.ship_late_day_count > 0).groupby(past.carrier).mean()
    )
    baseline = baseline.fillna((past.ship_late_day_count > 0).mean())
    assert result.baseline_error == pytest.approx(
        np.mean((baseline - scored_pdf.is_late) ** 2)
    )
    assert result.model_error == pytest.approx(
        np.mean((scored_pdf.late_probability - scored_pdf.is_late) ** 2)
    )
    assert result.model_error < 0.97 * result.baseline_error

    perturbed_df = with_sql_columns(
        shipments,
        ship_late_day_count="if(is_held_out, 9, ship_late_day_count)",
        tpt_day_count="0",
    )
    columns = ("order_id", "late_probability")
    assert values(predict_late_shipment(perturbed_df).predictions, *columns) == values(
        result.predictions, *columns
    )


def test_freight_model_beats_median_without_leakage(shipments, past):
    result = impute_historical_freight(shipments)
    scored_pdf = result.predictions.where("role = 'held_out'").toPandas()
    actual_costs = scored_pdf.historical_freight_cost
    assert result.baseline_error == pytest.approx(
        np.mean(abs(past.historical_freight_cost.median() - actual_costs)), rel=0.01
    )
    assert result.model_error == pytest.approx(
        np.mean(abs(scored_pdf.predicted_freight_cost - actual_costs))
    )
    assert result.model_error < 0.6 * result.baseline_error

    perturbed_df = with_sql_columns(
        shipments,
        historical_freight_cost="historical_freight_cost * if(is_held_out, 9, 1)",
    )
    columns = ("order_id", "predicted_freight_cost")
    assert values(
        impute_historical_freight(perturbed_df).predictions, *columns
    ) == values(result.predictions, *columns)


def test_demand_forecast_beats_plant_mean_without_leakage(model, shipments, past):
    result = forecast_plant_demand(shipments, model.network.wh_capacities)
    scored_pdf = result.predictions.toPandas()
    baseline = scored_pdf.plant_code.map(
        past.plant_code.value_counts() / past.order_date.nunique()
    )
    assert (
        len(scored_pdf) == past.plant_code.nunique() * scored_pdf.order_date.nunique()
    )
    assert result.baseline_error == pytest.approx(
        np.mean((baseline - scored_pdf.actual_orders) ** 2)
    )
    assert result.model_error == pytest.approx(
        np.mean((scored_pdf.forecast_orders - scored_pdf.actual_orders) ** 2)
    )
    assert result.model_error < 0.8 * result.baseline_error
    assert scored_pdf.is_overload_expected.equals(
        scored_pdf.forecast_orders > scored_pdf.daily_order_capacity
    )

    perturbed_result = forecast_plant_demand(
        shipments.union(shipments.where("is_held_out")), model.network.wh_capacities
    )
    columns = ("order_date", "plant_code", "forecast_orders")
    assert values(perturbed_result.predictions, *columns) == values(
        result.predictions, *columns
    )


@pytest.mark.parametrize("days", [1, 2])
def test_models_handle_minimal_training_data(spark, days):
    daily_orders = [
        make_order(f"{day}", order_date=f"2024-01-0{day + 1}") for day in range(days)
    ]
    small_model = LiveModel(make_bronze_dfs(spark, order_list=daily_orders))
    assert (
        0
        <= predict_late_shipment(small_model.orders)
        .predictions.first()
        .late_probability
        <= 1
    )
    assert (
        0
        <= impute_historical_freight(small_model.shipments)
        .predictions.first()
        .predicted_freight_cost
        < 100
    )
    forecast_df = forecast_plant_demand(
        small_model.orders, small_model.network.wh_capacities
    ).predictions
    assert values(forecast_df, "forecast_orders") == [(1.0,)] * (days - 1)


def test_segmentation_recovers_and_labels_synthetic_clusters(spark):
    profiles_df = spark.range(100).selectExpr(
        "string(id) AS customer",
        "if(id < 10, 5000, 20) AS order_count",
        "50D AS average_weight",
        "if(id >= 80, 0.9D, 0.1D) + id % 3 / 100 AS express_share",
        *(
            f"0D AS {name}"
            for name in ("economy_share", "pickup_share", "unassigned_share")
        ),
        "double(NULL) AS savings_percentage",
    )
    segment_counts_df = (
        segment_customers(profiles_df, 3).groupBy("segment_id", "segment_name").count()
    )
    assert values(segment_counts_df) == [
        (1, "typical", 70),
        (2, "high express share", 20),
        (3, "high volume", 10),
    ]


def test_segmentation_is_independent_of_partition_count(spark):
    def compute_segments(num_partitions: int) -> list[tuple]:
        profiles_df = spark.range(600, numPartitions=num_partitions).selectExpr(
            "string(id) AS customer",
            "1 + pmod(hash(id), 90) AS order_count",
            "1D + pmod(hash(id, 1), 500) AS average_weight",
            *(
                f"pmod(hash(id, '{name}'), 97) / 97 AS {name}"
                for name in (
                    "express_share",
                    "economy_share",
                    "pickup_share",
                    "unassigned_share",
                    "savings_percentage",
                )
            ),
        )
        return values(
            segment_customers(profiles_df), "customer", "segment_id", "segment_name"
        )

    assert compute_segments(1) == compute_segments(4) == compute_segments(16)


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_additive_model_fits_an_effect_for_each_of_5000_categories(spark, family):
    orders_df = spark.range(100_000).selectExpr(
        "id % 5000 AS lane", "0D AS slope", "double(id % 2) AS outcome"
    )
    predictions_df = predict_with_additive_model(
        orders_df, "outcome", [["lane"]], "slope", family, untrained=0.5
    )
    assert predictions_df.where("abs(prediction - outcome) < 0.2").count() == 100_000


def test_equally_frequent_categories_are_indexed_deterministically(spark, monkeypatch):
    original_fit_mean = additive._fit_mean
    feature_index_by_lane = {}

    def fit_mean_spy(profiles_df, settings):
        feature_index_by_lane.update(
            (row.lane, row.features.toArray().argmax()) for row in profiles_df.collect()
        )
        return original_fit_mean(profiles_df, settings)

    monkeypatch.setattr(additive, "_fit_mean", fit_mean_spy)
    orders_df = spark.range(10, 50).selectExpr(
        "id AS lane", "0D AS slope", "sqrt(id) AS outcome"
    )
    predict_with_additive_model(
        orders_df, "outcome", [["lane"]], "slope", "gaussian", untrained=0.0
    )
    assert feature_index_by_lane == {lane: lane - 10 for lane in range(10, 50)}
