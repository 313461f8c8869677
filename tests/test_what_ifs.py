"""Compare assignment analyses on small datasets with manually calculated results.

Of the five orders, order 10 is assigned to plant A at cost 7, order 11 is displaced to B at cost 9, and order 12 is
assigned to V at cost 11. Order 9 is unassigned because A and B are at capacity, and order 13 has no tariff.
Historical costs are 9 for order 10 and 7 each for orders 11 and 9.
"""

import pytest

from quayside.operators import choices, freight, orders, pools, scenarios, summaries
from quayside.operators.allocation import allocate_capacity
from quayside.plans.model import LiveModel
from tests.support.compare import values
from tests.support.tables import (
    FIVE_ORDERS,
    make_bronze_dfs,
    make_order,
    row,
    make_tariff_line,
)


@pytest.fixture(scope="module")
def model(spark):
    return LiveModel(make_bronze_dfs(spark))


def test_options_with_null_cost_or_capacity_are_ineligible(spark):
    rows = [(1.0, 1), (None, 1), (2.0, None), (-3.0, 0)]
    options_df = spark.createDataFrame(
        rows, "total_logistics_cost double, warehouse_daily_order_capacity int"
    )
    assert values(choices.eligible_options(options_df)) == [(-3, 0), (1, 1)]


def test_cost_of_capacity(model):
    assert values(scenarios.cost_of_capacity(model.choices, model.picks)) == [
        ("A", 3, 1, 1, 1, 2, 1),
        ("V", 1, 1, 0, 0, 0, 0),
    ]


def test_capacity_scenarios(model):
    assert values(scenarios.capacity_scenarios(model.choices, [80, 100, 200])) == [
        (80, 1, 1, 3, 11, None),
        (100, 3, 2, 1, 27, 0),
        (200, 4, 3, 0, 34, 0),
    ]


def test_plant_shift_matrix(model):
    assert values(summaries.plant_shift_matrix(model.shipments, model.picks)) == [
        ("A", None, 2, 4, 0, None, 0.5),
        ("A", "B", 1, 2, 0, -2, 0.25),
        ("A", "V", 1, 20, 1, None, 0.25),
        ("B", "A", 1, 10, 0, 2, 1),
    ]


def test_savings_rollup(model):
    rollup = values(summaries.savings_rollup(model.assignments))
    assert len(rollup) == 12
    assert [row[2:] for row in rollup if row[:2] == ("2024-01", "all")] == [
        ("AIR", 1, 1, 7, 9, -2, -2 / 7, -1),
        ("GROUND", 1, 1, 9, 7, 2, 2 / 9, 1),
        ("all", 2, 1, 16, 16, 0, 0, 0),
    ]


def test_tariff_line_usage(model):
    usage_df = freight.tariff_line_usage(
        allocate_capacity(model.choices), model.routing.lines
    )
    assert values(usage_df, "mode_dsc", *usage_df.columns[-5:]) == [
        ("AIR", 1, 2, 5, 1, 3),
        ("GROUND", 2, 30, 15, 0, 0),
    ]


def test_consolidation_saves_minimum_charge_unless_no_weight_band_matches(spark):
    heavy_orders = [
        make_order(order_id, order_date="2024-01-02", weight="60") for order_id in "34"
    ]
    capacity_rows = [row(plant_code="A", daily_capacity="9")]
    model = LiveModel(
        make_bronze_dfs(
            spark,
            order_list=[make_order("1"), make_order("2"), *heavy_orders],
            wh_capacities=capacity_rows,
        )
    )
    savings_df = freight.consolidation_savings(model.assignments, model.routing.lines)
    assert values(savings_df, *savings_df.columns[5:]) == [
        (2, 4, 10, "K", 5, 5),
        (2, 120, 60, None, None, None),
    ]


def test_loss_scenarios_strand_orders_whose_only_alternative_has_zero_capacity(spark):
    # B has zero capacity and is the only plant linked to port Y, where carrier L ships up to 10 kg at cost 8.
    network = {
        "freight_rates": [
            *FIVE_ORDERS["freight_rates"],
            make_tariff_line("0", "10", "0", carrier="L", orig_port="Y", min_cost="8"),
        ],
        "plant_ports": [
            row(plant_code=plant, port=port) for plant, port in zip("ABV", "XYX")
        ],
        "wh_capacities": [
            row(plant_code=plant, daily_capacity=capacity)
            for plant, capacity in zip("ABV", "105")
        ],
    }
    options_df = LiveModel(make_bronze_dfs(spark, **network)).options
    assert values(scenarios.plant_loss_impact(options_df)) == [
        ("A", 4, 3, 3, 0),
        ("V", 1, 1, 0, 1),
    ]
    assert values(scenarios.port_loss_impact(options_df)) == [("X", 4, 4, 4, 0)]
    # Carrier loss impact depends only on the tariff, not on plant capacity.
    carrier_impact_df = scenarios.carrier_loss_impact(choices.rank_options(options_df))
    assert values(carrier_impact_df) == [("K", 4, 4, 1, 15), ("L", 3, 0, 0, 0)]


def test_capacity_pools_group_transitively_connected_plants(spark):
    edges = [
        ("1", "B", 2),
        ("1", "C", -1),
        ("2", "C", -1),
        ("2", "A", 5),
        ("2", "A", 5),
        ("3", "D", 4),
    ]
    schema = "order_id string, candidate_plant_code string, warehouse_daily_order_capacity int"
    options_df = spark.createDataFrame(edges, schema)
    assert values(pools.capacity_pools(options_df)) == [
        *((plant, "A", 3, 2, 7) for plant in "ABC"),
        ("D", "D", 1, 1, 4),
    ]


def test_tariff_band_gaps(spark):
    band_bounds = [
        ("0", "9"),
        ("2", "3"),
        ("10", "20"),
        ("20", "30"),
        ("45", "35"),
        ("50", "60"),
    ]
    bands = [make_tariff_line(*bounds) for bounds in band_bounds]
    order_rows = [
        make_order(str(number), weight=weight)
        for number, weight in enumerate(["9", "9.5", "9.25", "10", "70"])
    ]
    order_rows.append(make_order("9", weight="40", orig_port=None))
    model = LiveModel(
        make_bronze_dfs(spark, order_list=order_rows, freight_rates=bands)
    )
    gaps_df = scenarios.tariff_band_gaps(
        model.network.freight_rates, model.scan_orders()
    )
    assert values(gaps_df, *gaps_df.columns[4:]) == [(9, 10, 2, 18.75), (30, 50, 0, 0)]


def test_carrier_punctuality(spark):
    order_rows = [
        make_order(str(days), tpt_day_count=str(days)) for days in range(1, 19)
    ]
    order_rows += [
        make_order(
            "19", tpt_day_count="19", ship_late_day_count="1", ship_ahead_day_count="1"
        )
    ]
    order_rows += [make_order("20", tpt_day_count="90", ship_late_day_count="4")] * 2
    punctuality_df = summaries.carrier_punctuality(
        LiveModel(make_bronze_dfs(spark, order_list=order_rows)).scan_orders()
    )
    assert values(punctuality_df) == [("K", "STD", "2024-01", 20, 2, 1, 0.9, 2.5, 19)]
