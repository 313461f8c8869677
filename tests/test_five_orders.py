"""End-to-end model tests on five orders, checked against hand-calculated results."""

import pytest

from quayside.operators import choices, diagnostics, scenarios, summaries
from quayside.plans.model import LiveModel
from tests.support.compare import assert_tables_equal, values
from tests.support.tables import make_bronze_dfs, make_order, make_tariff_line


@pytest.fixture(scope="module")
def model(spark):
    return LiveModel(make_bronze_dfs(spark))


def test_options_are_priced_and_ranked(model):
    ranked_options = values(
        choices.rank_options(model.options),
        "order_id",
        "optimized_option_rank",
        "candidate_plant_code",
        "total_logistics_cost",
    )
    options_by_order = {
        order_id: [row[2:] for row in ranked_options if row[0] == order_id]
        for order_id, *_ in ranked_options
    }
    assert options_by_order == {
        "10": [("A", 7), ("B", 9), ("A", 12), ("B", 14)],
        "11": [("A", 7), ("B", 9)],
        "12": [("V", 11), ("A", 12), ("B", 14)],
        "9": [("A", 7), ("B", 9)],
    }


def test_weight_band_bounds_are_inclusive_at_any_magnitude(spark):
    bands = [
        ("-5", "0.5"),
        ("0.9", "8"),
        ("8", "8"),
        ("9", "3"),
        ("1e5", "1e7"),
        ("1e8", "1e300"),
    ]
    weights = ["1e-9", "0.5", "0.7", "0.9", "4", "8", "8.01", "1e6", "2e7", "1e300"]
    orders = [
        make_order(str(index), weight=weight) for index, weight in enumerate(weights)
    ]
    options_df = LiveModel(
        make_bronze_dfs(
            spark,
            order_list=orders,
            freight_rates=[make_tariff_line(*band) for band in bands],
        )
    ).options
    matches = values(
        options_df.filter("candidate_plant_code = 'A'"),
        "weight",
        "freight_min_weight_quant",
    )
    assert matches == [
        (float(w), float(low))
        for w in weights
        for low, high in bands
        if float(low) <= float(w) <= float(high)
    ]


def test_orders_are_allocated_in_lexicographic_id_order(model):
    columns = [
        "optimized_plant_code",
        "optimized_option_rank",
        "historical_total_cost",
        "estimated_savings",
        "savings_percentage",
    ]
    assert values(model.assignments, "order_id", *columns) == [
        ("10", "A", 1, 9, 2, 0.2222),
        ("11", "B", 2, 7, -2, -0.2857),
        ("12", "V", 1, None, None, None),
    ]


def test_historical_costs_match_between_options_and_choices(model):
    assert_tables_equal(
        choices.historical_costs(model.choices),
        choices.cheapest_historical_option(model.options),
    )


def test_comparison_covers_only_orders_with_both_costs(model):
    assert values(model.comparison)[0][1:] == (5, 4, 3, 2, 2, 1, 0.6, 16, 16, 0, 0)


def test_carrier_savings_exclude_orders_without_historical_cost(model):
    ground_df = summaries.carrier_cost_summary(model.assignments).filter(
        "optimized_transport_mode = 'GROUND'"
    )
    total_columns = [
        "optimized_order_count",
        "historical_total_cost",
        "optimized_total_cost",
        "estimated_savings",
    ]
    assert values(ground_df, *total_columns) == [(2, 9, 18, 2)]


def test_removing_vmi_restriction_saves_one_per_restricted_order(model):
    assert values(scenarios.vmi_restriction_cost(model.orders, model.routing)) == [
        ("V", 3, 0, 3, 3)
    ]


@pytest.mark.parametrize(
    ("placed", "statuses", "reasons"),
    [
        (
            {"10": "A", "11": "B", "12": "V"},
            ["CAPACITY_BOTTLENECK", "CAPACITY_BOTTLENECK"],
            [diagnostics.CAPACITY_BLOCKED],
        ),
        (
            {"10": "A", "11": "A", "12": "V", "9": "A"},
            ["CAPACITY_EXCEEDED", "UNDER_USED_NOT_COST_PREFERRED"],
            [],
        ),
        (
            {"10": "A", "11": "B", "12": "V", "9": "B"},
            ["FULLY_USED", "CAPACITY_EXCEEDED"],
            [],
        ),
        (
            {"10": "A", "12": "V"},
            [
                "CAPACITY_BOTTLENECK",
                "REVIEW_UNUSED_CAPACITY_WITH_UNASSIGNED_CANDIDATES",
            ],
            [diagnostics.POTENTIAL_GREEDY_ISSUE] * 2,
        ),
    ],
)
def test_diagnostics_classify_arbitrary_assignments(
    spark, model, placed, statuses, reasons
):
    placements_df = spark.createDataFrame(
        placed.items(), "order_id string, optimized_plant_code string"
    )
    grid_df = diagnostics.plant_date_grid(model.orders, model.network.wh_capacities)
    usage_df = diagnostics.fact_optimized_capacity_usage(
        grid_df, model.choices, placements_df
    )
    unassigned_df = diagnostics.fact_unassigned_order_diagnostic(
        model.orders, model.choices, placements_df, usage_df
    )

    expected = zip("ABV", [*statuses, "UNDER_USED_CANDIDATE_DEMAND_BELOW_CAPACITY"])
    assert values(usage_df, "plant_code", "capacity_diagnostic_status") == list(
        expected
    )
    assert [
        row.constraint_diagnostic_reason
        for row in unassigned_df.filter("valid_option_count > 0").collect()
    ] == reasons


def test_order_requires_review_when_plant_usage_is_missing(model):
    unassigned_df = diagnostics.fact_unassigned_order_diagnostic(
        model.orders, model.choices, model.placements, model.optimized_usage.limit(0)
    )
    assert (
        unassigned_df.filter("order_id = '9'").first().constraint_diagnostic_reason
        == diagnostics.REVIEW_REQUIRED
    )
