"""Data quality checks. Each returns its findings as rows; the calling job decides whether to fail."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quayside.functions.cells import cast_bronze_columns
from quayside.functions.frames import (
    aggregate,
    with_sql_columns,
    labelled,
    row_counts,
    union_all,
)
from quayside.operators.dimensions import DIMENSION_KEYS
from quayside.schemas import ORDER_LIST, Sheet

# Validation rules: rule name -> (column to check, condition that marks a violation).
_TARIFF_RULES = {
    "NEGATIVE_MIN_WEIGHT": ("min_weight_quant", "< 0"),
    "EMPTY_BAND": ("max_weight_quant", "<= min_weight_quant"),
    "NEGATIVE_MIN_COST": ("min_cost", "< 0"),
    "NEGATIVE_RATE": ("rate", "< 0"),
    "NEGATIVE_TRANSIT_DAYS": ("tpt_day_count", "< 0"),
}
_COST_RULES = {"NEGATIVE_UNIT_COST": ("cost_per_unit", "< 0")}
_CAPACITY_RULES = {"NON_POSITIVE_CAPACITY": ("daily_order_capacity", "<= 0")}

FACT_KEYS = {
    "fact_order_shipment": ["order_id"],
    "fact_warehouse_capacity_usage": ["date_key", "plant_code"],
}

_SHIPMENT_FOREIGN_KEYS = {
    "date_key": "dim_date",
    "customer": "dim_customer",
    "product_id": "dim_product",
    "plant_code": "dim_plant",
    "orig_port": "dim_port",
    "dest_port": "dim_port",
    "carrier": "dim_carrier",
    "service_level": "dim_service_level",
}


def null_profile(rows: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per required column with the table's `row_count` and the column's `null_count`."""
    null_count_exprs = {
        column: f"count(*) - count({column})" for column in required_columns
    }
    counts = aggregate(rows, [], row_count="count(*)", **null_count_exprs).unpivot(
        "row_count", None, "column_name", "null_count"
    )
    return counts.select("column_name", "row_count", "null_count")


def input_null_profile(bronze: DataFrame, sheet: Sheet) -> DataFrame:
    """Count missing or unparseable required values in one input. Tables without a key are deduplicated first."""
    typed = cast_bronze_columns(bronze, sheet).select(*sheet.silver_columns)
    profile = null_profile(
        typed if sheet.key else typed.distinct(), sheet.required_columns
    )
    return with_sql_columns(
        labelled(profile, table_name=sheet.table),
        severity="'WARNING'" if sheet is ORDER_LIST else "'FATAL'",
    )


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values, including null, that appear in more than one row."""
    return aggregate(rows, keys, row_count="count(*)").filter("row_count > 1")


def repeated_order_ids(typed: DataFrame, silver: DataFrame) -> DataFrame:
    """Find duplicate order ids in the raw input and after rounding, where ids such as '7.6' and '8.4' collide."""
    raw_duplicates = _check_duplicate_keys("raw_order_id", typed, "order_id", "WARNING")
    return raw_duplicates.unionByName(
        _check_duplicate_keys("silver_order_id", silver, "order_id", "FATAL")
    )


def repeated_plants(bronze: DataFrame, sheet: Sheet) -> DataFrame:
    """Find duplicate plant codes in the cost or capacity table."""
    return _check_duplicate_keys(
        f"{sheet.table}_plant",
        cast_bronze_columns(bronze, sheet),
        "plant_code",
        "FATAL",
    )


def _check_duplicate_keys(
    check_name: str, rows: DataFrame, key: str, severity: str
) -> DataFrame:
    return duplicate_keys(rows, [key]).selectExpr(
        f"'{check_name}' AS check_name",
        f"{key} AS key_value",
        "row_count",
        f"'{severity}' AS severity",
    )


def network_rule_violations(
    freight_rates: DataFrame, costs: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Return one row per rule violation in freight rates, costs and capacities. Pricing still uses the invalid rows."""

    def evaluate_rules(
        rows: DataFrame, id_columns: Sequence[str], rules: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{rule}', if({column} {condition}, double({column}), NULL)"
            for rule, (column, condition) in rules.items()
        )
        return rows.selectExpr(
            *id_columns, f"stack({len(rules)}, {stack_args}) AS (rule, bad_value)"
        )

    rate_id_columns = ["orig_port", "dest_port", "service_level", "min_weight_quant"]
    checks = {
        "freight_rates": evaluate_rules(
            freight_rates, ["carrier AS code", *rate_id_columns], _TARIFF_RULES
        ),
        "wh_costs": evaluate_rules(costs, ["plant_code AS code"], _COST_RULES),
        "wh_capacities": evaluate_rules(
            capacities, ["plant_code AS code"], _CAPACITY_RULES
        ),
    }
    results = union_all(
        labelled(rows, table_name=table) for table, rows in checks.items()
    )
    return results.filter("bad_value IS NOT NULL").select(
        "table_name", "rule", "code", *rate_id_columns, "bad_value"
    )


def carrier_type_conflicts(freight_rates: DataFrame) -> DataFrame:
    """Find carriers with more than one carrier type in the freight rates. Null counts as a distinct type."""
    return aggregate(
        freight_rates.select("carrier", "carrier_type").distinct(),
        ["carrier"],
        type_count="count(*)",
        carrier_types="sort_array(collect_list(carrier_type))",
        has_null_type="bool_or(carrier_type IS NULL)",
    ).filter("type_count > 1")


def dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union all dimension rows as `dimension_name` and `member_key`, the row's key cast to string."""
    return union_all(
        rows.selectExpr(
            f"'{name}' AS dimension_name",
            f"string({DIMENSION_KEYS[name]}) AS member_key",
        )
        for name, rows in dimensions.items()
    )


def dimension_key_audit(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, null keys and duplicated key values in each dimension."""
    members = dimension_members(dimensions)
    key_counts = aggregate(members, members.columns, holders="count(*)")
    dimension_names = members.sparkSession.sql(
        f"VALUES {', '.join(map(repr, dimensions))}"
    ).toDF("dimension_name")
    audits = aggregate(
        union_all([key_counts, dimension_names]),
        ["dimension_name"],
        total_rows="coalesce(sum(holders), 0)",
        null_key_count="coalesce(sum(holders) FILTER (WHERE member_key IS NULL), 0)",
        duplicate_key_count="count_if(holders > 1)",
    )
    return with_sql_columns(
        audits, status="if(null_key_count + duplicate_key_count = 0, 'PASS', 'FAIL')"
    )


def fact_grain_audit(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicated key values in each fact table, at the grain defined in `FACT_KEYS`."""
    duplicates = {
        name: duplicate_keys(rows, FACT_KEYS[name]) for name, rows in facts.items()
    }
    audits = row_counts(duplicates, "fact_name").withColumnRenamed(
        "row_count", "duplicate_key_count"
    )
    return with_sql_columns(
        audits, status="if(duplicate_key_count = 0, 'PASS', 'FAIL')"
    )


def fact_dimension_orphans(
    shipments: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Check referential integrity by counting null and orphaned values for each foreign key of the shipment fact."""
    group_columns = ["fact_column", "dimension_name"]
    fk_count = len(_SHIPMENT_FOREIGN_KEYS)
    fk_labels = {
        column: f"'{column}', '{dimension}'"
        for column, dimension in _SHIPMENT_FOREIGN_KEYS.items()
    }
    stack_args = ", ".join(
        f"{label}, string({column})" for column, label in fk_labels.items()
    )
    fk_values = shipments.selectExpr(
        f"stack({fk_count}, {stack_args}) AS (fact_column, dimension_name, member_key)"
    )
    unmatched = aggregate(fk_values, fk_values.columns, holders="count(*)").join(
        dimension_members(dimensions), ["dimension_name", "member_key"], "left_anti"
    )
    all_foreign_keys = shipments.sparkSession.sql(
        f"SELECT stack({fk_count}, {', '.join(fk_labels.values())})"
    ).toDF(*group_columns)
    return aggregate(
        union_all([unmatched, all_foreign_keys]),
        group_columns,
        null_rows="coalesce(sum(holders) FILTER (WHERE member_key IS NULL), 0)",
        orphan_rows="coalesce(sum(holders) FILTER (WHERE member_key IS NOT NULL), 0)",
        orphan_keys="count(member_key)",
        first_orphan_key="min(member_key)",
    )


def invalid_option_costs(options: DataFrame) -> DataFrame:
    """Return the options with a null or negative cost, or a non-positive total."""
    is_valid_expr = "freight_cost >= 0 AND warehouse_handling_cost >= 0 AND total_logistics_cost > 0"
    return options.filter(f"({is_valid_expr}) IS NOT TRUE").selectExpr(
        "order_id",
        "candidate_plant_code",
        "candidate_orig_port",
        "candidate_carrier",
        "candidate_transport_mode",
        "freight_min_cost",
        "freight_rate",
        "warehouse_cost_per_unit",
        "freight_cost",
        "warehouse_handling_cost",
        "total_logistics_cost",
    )


def invalid_capacity_usage(historical_usage: DataFrame) -> DataFrame:
    """Return the days on which a plant shipped without a valid capacity."""
    is_valid_expr = "daily_order_capacity > 0 AND order_count > 0 AND capacity_usage_ratio IS NOT NULL"
    return historical_usage.filter(f"({is_valid_expr}) IS NOT TRUE").selectExpr(
        "date_key",
        "order_date",
        "plant_code",
        "daily_order_capacity",
        "order_count",
        "capacity_usage_ratio",
    )


def capacity_breaches(
    historical_usage: DataFrame, optimized_usage: DataFrame
) -> DataFrame:
    """Return the plant-days over capacity, with severity INFO for historical usage and FATAL for optimized usage."""

    def select_breaches(
        usage: DataFrame, source: str, count_column: str, severity: str
    ) -> DataFrame:
        return usage.filter("is_capacity_exceeded").selectExpr(
            f"'{source}' AS source",
            "order_date",
            "plant_code",
            "daily_order_capacity",
            f"{count_column} AS order_count",
            f"{count_column} - daily_order_capacity AS excess_orders",
            f"'{severity}' AS severity",
        )

    historical_breaches = select_breaches(
        historical_usage, "historical", "order_count", "INFO"
    )
    return historical_breaches.unionByName(
        select_breaches(optimized_usage, "optimized", "optimized_order_count", "FATAL")
    )
