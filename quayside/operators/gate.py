"""Data quality gate: fifteen checks over the stored tables, run as one query.

Every check runs regardless of the other results. A missing table is counted by the existence check, and the checks
that depend on it report no issues.
"""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, union_all
from quayside.operators import quality, reconciliation
from quayside.operators.diagnostics import POTENTIAL_GREEDY_ISSUE, REVIEW_REQUIRED
from quayside.operators.dimensions import DIMENSION_KEYS

_INFORMATIONAL = "informational"

# Check names by quality area. Monitoring depends on these names.
CHECKS = {
    "table_existence": ["all_expected_tables_exist"],
    "dimension_keys": ["dimension_keys_unique_and_not_null"],
    "gold_fact_grain": ["gold_fact_grains_valid"],
    "costs": ["freight_option_costs_valid"],
    "capacity": ["historical_capacity_values_valid"],
    "optimization_coverage": [
        "optimized_plus_unassigned_equals_historical_orders",
        "no_overlap_between_assigned_and_unassigned_orders",
    ],
    "optimization_grain": ["one_optimized_assignment_per_order"],
    "optimization_capacity": ["optimized_capacity_not_exceeded"],
    "optimization_diagnostics": ["valid_unassignment_reasons"],
    "optimization_costs": [
        "optimization_savings_consistent",
        "cost_comparison_matches_detail",
    ],
    _INFORMATIONAL: [
        "historical_capacity_exceeded_rows",
        "potential_greedy_issue_rows",
        "review_required_unassignment_rows",
    ],
}

_SHIPMENTS = "fact_order_shipment"
_OPTIONS = "fact_freight_cost_option"
_HISTORICAL_USAGE = "fact_warehouse_capacity_usage"
_ASSIGNMENTS = "fact_optimized_order_assignment"
_OPTIMIZED_USAGE = "fact_optimized_capacity_usage"
_UNASSIGNED = "fact_unassigned_order_diagnostic"
_COMPARISON = "fact_cost_comparison"
_ORDER_FACTS = (_SHIPMENTS, _ASSIGNMENTS, _UNASSIGNED)


def _filter_capacity_exceeded(usage: DataFrame) -> DataFrame:
    return usage.filter("is_capacity_exceeded")


def _filter_by_reason(reason: str, diagnostic: DataFrame) -> DataFrame:
    return diagnostic.filter(F.col("constraint_diagnostic_reason") == reason)


def _any_mismatch(comparison: DataFrame, *order_facts: DataFrame) -> DataFrame:
    measures = reconciliation.summary_reconciliation(comparison, *order_facts)
    return aggregate(measures, [], is_match="bool_and(is_match)").filter("NOT is_match")


# Checks that count offending rows: check name -> (function that returns those rows, input tables).
_ROW_CHECKS = {
    "freight_option_costs_valid": (quality.invalid_option_costs, [_OPTIONS]),
    "historical_capacity_values_valid": (
        quality.invalid_capacity_usage,
        [_HISTORICAL_USAGE],
    ),
    "no_overlap_between_assigned_and_unassigned_orders": (
        reconciliation.assignment_overlap,
        [_ASSIGNMENTS, _UNASSIGNED],
    ),
    "one_optimized_assignment_per_order": (
        partial(quality.duplicate_keys, keys=["order_id"]),
        [_ASSIGNMENTS],
    ),
    "optimized_capacity_not_exceeded": (_filter_capacity_exceeded, [_OPTIMIZED_USAGE]),
    "valid_unassignment_reasons": (reconciliation.reason_domain_audit, [_UNASSIGNED]),
    "optimization_savings_consistent": (
        reconciliation.savings_mismatches,
        [_ASSIGNMENTS],
    ),
    "cost_comparison_matches_detail": (_any_mismatch, [_COMPARISON, *_ORDER_FACTS]),
    "historical_capacity_exceeded_rows": (
        _filter_capacity_exceeded,
        [_HISTORICAL_USAGE],
    ),
    "potential_greedy_issue_rows": (
        partial(_filter_by_reason, POTENTIAL_GREEDY_ISSUE),
        [_UNASSIGNED],
    ),
    "review_required_unassignment_rows": (
        partial(_filter_by_reason, REVIEW_REQUIRED),
        [_UNASSIGNED],
    ),
}

# Checks that count failing tables: check name -> (audit function, audited tables).
_TABLE_CHECKS = {
    "dimension_keys_unique_and_not_null": (quality.dimension_key_audit, DIMENSION_KEYS),
    "gold_fact_grains_valid": (quality.fact_grain_audit, quality.FACT_KEYS),
}


def quality_summary(
    spark: SparkSession, expected: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return each check's status and issue count. `expected` maps table names to DataFrames, or to None if missing."""
    tables = {name: df for name, df in expected.items() if df is not None}
    initial_counts = {"all_expected_tables_exist": len(expected) - len(tables)}
    values_sql = ", ".join(
        f"('{area}', '{name}', {initial_counts.get(name, 0)}L)"
        for area, names in CHECKS.items()
        for name in names
    )
    all_checks = spark.sql(f"VALUES {values_sql}").toDF("area", "check_name", "issues")
    totals = aggregate(
        union_all([all_checks, *_run_checks(tables)]),
        ["check_name"],
        quality_area="max(area)",
        issue_count="sum(issues)",
    )
    status_expr = f"CASE WHEN quality_area = '{_INFORMATIONAL}' THEN 'INFO' WHEN issue_count = 0 THEN 'PASS' ELSE 'FAIL' END"
    return totals.selectExpr(
        "quality_area", "check_name", f"{status_expr} AS status", "issue_count"
    )


def _run_checks(tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    """Yield a DataFrame of `check_name` and `issues` counts for each check whose input tables are available."""

    def to_issue_counts(
        check: str, findings: DataFrame, count_expr: str = "1L"
    ) -> DataFrame:
        return findings.selectExpr(
            f"'{check}' AS check_name", f"{count_expr} AS issues"
        )

    for check, (find_issues, table_names) in _ROW_CHECKS.items():
        if all(name in tables for name in table_names):
            yield to_issue_counts(
                check, find_issues(*(tables[name] for name in table_names))
            )
    for check, (audit, table_names) in _TABLE_CHECKS.items():
        if available_tables := {
            name: tables[name] for name in table_names if name in tables
        }:
            yield to_issue_counts(
                check, audit(available_tables).filter("status = 'FAIL'")
            )
    if all(name in tables for name in _ORDER_FACTS):
        counts = reconciliation.distinct_order_counts(
            *(tables[name] for name in _ORDER_FACTS)
        )
        diff_expr = "abs(orders_with_optimized_assignment + orders_unassigned_under_constraints - historical_order_count)"
        yield to_issue_counts(
            "optimized_plus_unassigned_equals_historical_orders", counts, diff_expr
        )
