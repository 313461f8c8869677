import datetime

import pytest

from quayside.errors import DataQualityError
from quayside.operators import network, orders
from quayside.plans import catalog, stages
from quayside.plans.model import LiveModel
from quayside.schemas import FREIGHT_RATES, WH_COSTS
from tests.support.compare import values
from tests.support.tables import (
    at,
    frame,
    make_bronze_dfs,
    make_order,
    row,
    make_tariff_line,
)


def make_typed_orders(spark, *rows):
    return orders.cast_orders(frame(spark, "order_list", rows))


def test_rows_are_promoted_to_silver_or_rejected_with_reason(spark):
    typed_df = make_typed_orders(
        spark,
        make_order("1.4", customer=None),
        make_order("2", weight="0"),
        make_order("3", unit_quant="n/a"),
        make_order("4.4", weight=None, ship_late_day_count="-1", unit_quant="0.9"),
    )
    assert values(orders.silver_orders(typed_df), "order_id") == [("1",)]
    assert values(
        orders.rejected_orders(typed_df), "order_id", "reject_reason", "failed_columns"
    ) == [
        ("2", "RULE_FAILED", ["weight"]),
        ("3", "NULL_MEASURE", ["unit_quant"]),
        ("4.4", "RULE_FAILED", ["unit_quant", "weight", "ship_late_day_count"]),
    ]


ORDER_VERSIONS = [
    make_order("7.6", order_date="2024-01-09"),
    make_order("8.4", order_date="2024-01-02", loaded=1),
    make_order("8", order_date="2024-01-03", loaded=2, weight="-1"),
    make_order("8", order_date="2024-01-04", loaded=3, carrier=None),
    make_order("9", orig_port=None, weight="99"),
    *[make_order("9", orig_port="")] * 3,
    make_order("10"),
]


def test_keeps_latest_complete_version_and_breaks_ties_nulls_last(spark):
    current_df = orders.current_orders(
        orders.silver_orders(make_typed_orders(spark, *ORDER_VERSIONS))
    )
    assert values(current_df, "order_id", "order_date", "orig_port") == [
        ("10", datetime.date(2024, 1, 1), "X"),
        ("8", datetime.date(2024, 1, 2), "X"),
        ("9", datetime.date(2024, 1, 1), ""),
    ]


def test_first_version_uses_same_tiebreaker_as_latest(spark):
    first_versions_df = orders.track_first_versions(
        orders.silver_orders(make_typed_orders(spark, *ORDER_VERSIONS))
    )
    assert values(
        first_versions_df, "order_id", "ingestion_timestamp", "orig_port"
    ) == [
        ("10", at(0), "X"),
        ("8", at(0), "X"),
        ("9", at(0), ""),
    ]


def test_non_current_rows_are_quarantined_with_reason(spark, warehouse):
    stages.store_current_orders(
        LiveModel(make_bronze_dfs(spark, order_list=ORDER_VERSIONS)), warehouse
    )
    assert values(
        warehouse.read("quality.quarantined_orders"),
        "order_id",
        "quarantine_reason",
        "row_count",
    ) == [
        ("8", "INCOMPLETE", 1),
        ("8", "SUPERSEDED", 1),
        ("9", "SUPERSEDED", 1),
        ("9", "SUPERSEDED", 2),
    ]


@pytest.mark.parametrize(
    "rows",
    [[make_order("1"), make_order("1.2")], [make_order("1", customer=None)]],
    ids=["repeat", "null"],
)
def test_strict_mode_writes_no_current_orders_on_duplicates_or_nulls(
    spark, warehouse, rows
):
    with pytest.raises(DataQualityError, match="quarantined_orders"):
        stages.store_current_orders(
            LiveModel(make_bronze_dfs(spark, order_list=rows)), warehouse, strict=True
        )
    assert not warehouse.is_stored(catalog.CURRENT_ORDERS)


def test_silver_stage_reports_rejects_nulls_and_duplicate_ids(spark, warehouse, caplog):
    stages.store_silver_orders(
        make_bronze_dfs(spark, order_list=ORDER_VERSIONS), warehouse
    )
    assert warehouse.read(catalog.SILVER_ORDERS).count() == len(ORDER_VERSIONS) - 1
    assert values(
        warehouse.read("quality.order_columns_with_nulls"), "column_name", "null_count"
    ) == [("carrier", 1)]
    assert values(
        warehouse.read("quality.repeated_order_ids").filter("key_value = '8'"),
        "check_name",
        "row_count",
    ) == [
        ("raw_order_id", 2),
        ("silver_order_id", 3),
    ]
    assert "rejected_orders: 1 rows" in caplog.text


def test_deduplicates_tariff_lines_across_files_and_keeps_distinct_rates(spark):
    tariff_lines = [
        make_tariff_line("0", "10", "3"),
        make_tariff_line("0.0", "1e1", "3.0", carrier=" k", file="b.xlsx", loaded=1),
    ]
    tariff_lines += [
        make_tariff_line("0", "10", "4", loaded=2),
        make_tariff_line("0", "10", "on request"),
    ]
    cleaned_df = network.clean_table(
        frame(spark, "freight_rates", tariff_lines), FREIGHT_RATES
    )
    assert values(cleaned_df, "rate", "source_file_path") == [
        (3.0, "b.xlsx"),
        (4.0, "a.xlsx"),
    ]


COSTS = [
    row(day, plant_code="a", cost_per_unit=cost)
    for day, cost in [(0, "9"), (1, "-2"), (1, "-1"), (2, "tbd")]
]


def test_keeps_latest_parseable_plant_cost_and_breaks_ties_by_highest(spark):
    costs_df = network.clean_table(frame(spark, "wh_costs", COSTS), WH_COSTS)
    assert values(costs_df, "plant_code", "cost_per_unit") == [("A", -1.0)]


def test_strict_network_stage_fails_before_writing_silver_but_persists_findings(
    spark, warehouse
):
    with pytest.raises(DataQualityError) as exc_info:
        stages.store_silver_network(
            make_bronze_dfs(spark, wh_costs=COSTS), warehouse, strict=True
        )
    assert exc_info.value.findings == {
        "quarantined_network_rows": 1,
        "repeated_plants": 1,
    }
    assert not any(map(warehouse.is_stored, catalog.NETWORK_TABLES))
    quarantined_row = warehouse.read("quality.quarantined_network_rows").first()
    assert (quarantined_row.null_columns, quarantined_row.cells) == (
        ["cost_per_unit"],
        {"plant_code": "a", "cost_per_unit": "tbd"},
    )
    assert values(warehouse.read("quality.network_rule_violations"), "rule") == [
        ("NEGATIVE_UNIT_COST",)
    ]
