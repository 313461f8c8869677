"""Each data quality check must pass on valid tables and detect the defect it targets. All defects are synthetic."""

import pytest

from quayside.errors import DataQualityError
from quayside.functions.frames import with_sql_columns
from quayside.plans import catalog, stages
from quayside.plans.model import LiveModel
from tests.support.compare import values
from tests.support.tables import make_bronze_dfs, row, make_tariff_line

SHIPMENTS = "fact_order_shipment"
ASSIGNMENTS = "fact_optimized_order_assignment"
DETAIL_MISMATCH = {"cost_comparison_matches_detail": 1}


def duplicate_rows(df):
    return df.union(df)


def override_columns(**columns):
    return lambda df: with_sql_columns(df, **columns)


def capacities(daily_capacity):
    return {
        "wh_capacities": [
            row(plant_code=plant, daily_capacity=daily_capacity) for plant in "ABV"
        ]
    }


@pytest.mark.parametrize(
    ("stage", "inputs", "finding"),
    [
        (
            stages.store_dimensions,
            {
                "freight_rates": [
                    make_tariff_line("0", "9"),
                    make_tariff_line("9", "99", carrier_type=None),
                ]
            },
            "carrier_type_conflicts",
        ),
        (
            stages.store_facts,
            {"wh_costs": [row(plant_code="A", cost_per_unit="-1")]},
            "invalid_option_costs",
        ),
        (stages.store_assignment, capacities("0"), "all_orders_unassigned"),
        (stages.store_diagnostics, capacities("-1"), "plant_days_over_capacity"),
    ],
)
def test_strict_stages_fail_before_writing(spark, warehouse, stage, inputs, finding):
    with pytest.raises(DataQualityError, match=finding):
        stage(LiveModel(make_bronze_dfs(spark, **inputs)), warehouse, strict=True)
    assert not any(map(warehouse.is_stored, catalog.REFRESH_TABLES))


def test_duplicate_assignment_fails_even_in_non_strict_mode(spark, warehouse):
    model = LiveModel(make_bronze_dfs(spark))
    stages.store_assignment(model, warehouse)
    model.shipments = duplicate_rows(model.shipments)
    with pytest.raises(DataQualityError, match="orders_assigned_twice"):
        stages.store_assignment(model, warehouse)
    assert values(warehouse.read(catalog.ASSIGNMENTS), "order_id") == [
        ("10",),
        ("11",),
        ("12",),
    ]
