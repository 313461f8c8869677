"""Refresh pipeline stages. Each reads its inputs from a model, validates them and writes its output tables.

Data quality findings are written to the warehouse's `quality` layer. They fail a stage only in strict mode, and do
so before any of its output tables are overwritten. Two findings can only be caused by a bug, so they always fail the
stage: an invalid dimension key and a duplicate order assignment.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from quayside.errors import DataQualityError
from quayside.functions.frames import prevent_filter_pushdown, row_counts, union_all
from quayside.operators import (
    choices,
    diagnostics,
    facts,
    funnel,
    network,
    orders,
    quality,
    summaries,
)
from quayside.operators.allocation import assign_routes
from quayside.operators.dimensions import all_dimensions
from quayside.operators.gate import quality_summary
from quayside.operators.routing import (
    attach_line_ids,
    routing_tables,
    valid_shipping_options,
)
from quayside.plans import catalog
from quayside.plans.findings import Tables, report, store_and_check, store_and_report
from quayside.plans.model import Model
from quayside.runtime import run_concurrently, snapshot
from quayside.schemas import LINEAGE_COLUMNS, NETWORK_SHEETS, ORDER_LIST
from quayside.sources import views
from quayside.sources.warehouse import Warehouse, unqualified_name

log = logging.getLogger(__name__)

GATE_RESULTS = "quality.gate_results"

_LANE_AND_WEIGHT_COLUMNS = ("dest_port", "service_level", "orig_port", "weight")


def store_silver_orders(bronze: Tables, warehouse: Warehouse) -> None:
    """Cast and validate the raw orders, reading and parsing them once. Nulls and duplicate IDs are only warnings."""
    parsed_df = snapshot(
        orders.with_canonical_id(orders.cast_orders(bronze[ORDER_LIST.table])),
        compact=True,
    )
    typed_df = parsed_df.drop("canonical_id")
    silver_df = orders.silver_orders(parsed_df)

    def run_checks() -> Tables:
        null_counts_df = quality.null_profile(typed_df, ORDER_LIST.required_columns)
        return {
            "rejected_orders": orders.rejected_orders(typed_df),
            "order_columns_with_nulls": null_counts_df.filter("null_count > 0"),
            "repeated_order_ids": quality.repeated_order_ids(typed_df, silver_df),
        }

    store_and_report(warehouse, {catalog.SILVER_ORDERS: silver_df}, run_checks)


def store_current_orders(
    model: Model, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Deduplicate to one complete row per order ID. Strict mode fails on duplicate IDs or nulls in required columns."""
    silver_df = model.silver_orders

    def run_checks() -> Tables:
        return {"quarantined_orders": orders.excluded_orders(silver_df)}

    tables = {
        catalog.CURRENT_ORDERS: orders.current_orders(silver_df, model.order_buckets)
    }
    store_and_report(
        warehouse,
        tables,
        run_checks,
        stop=strict,
        buckets={catalog.CURRENT_ORDERS: model.order_buckets},
    )


def store_silver_network(
    bronze: Tables, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Clean the six network tables. Strict mode fails on nulls in required columns or duplicate plants."""

    def run_checks(outputs: Tables) -> Tables:
        rule_inputs = (
            outputs[f"silver.{name}"]
            for name in ("freight_rates", "wh_costs", "wh_capacities")
        )
        duplicate_dfs = (
            quality.repeated_plants(bronze[sheet.table], sheet)
            for sheet in NETWORK_SHEETS
            if sheet.key
        )
        return {
            "quarantined_network_rows": network.quarantined_rows(bronze),
            "repeated_plants": union_all(duplicate_dfs),
            "network_rule_violations": quality.network_rule_violations(*rule_inputs),
        }

    tables = {
        f"silver.{name}": df for name, df in vars(network.clean_network(bronze)).items()
    }
    store_and_check(
        warehouse, tables, run_checks, stop=strict, harmless=["network_rule_violations"]
    )


def store_routing(model: Model, warehouse: Warehouse) -> None:
    """Pre-join and store the network tables so downstream stages see the same line IDs across sessions."""
    warehouse.overwrite_all(
        {f"routing.{name}": df for name, df in routing_tables(model.network).items()}
    )


def store_shipping_options(model: Model, warehouse: Warehouse) -> None:
    """Store all priced shipping options, bucketed by order ID, so no later stage rejoins orders to the network."""
    # Orders are already unique; distinct() forces a bucketed scan. Otherwise Spark packs many buckets into one task,
    # which then spills to disk when sorting their options.
    bucketed_df = model.orders.drop(*LINEAGE_COLUMNS).distinct()
    # Orders with similar lane and weight match the same tariff lines, so sorting makes their options compress better.
    # The optimizer would eliminate a sort that feeds directly into a join.
    sorted_df = prevent_filter_pushdown(
        bucketed_df.sortWithinPartitions(*_LANE_AND_WEIGHT_COLUMNS), ["weight"]
    )
    options_df = valid_shipping_options(
        sorted_df, model.routing, by_order=model.order_buckets
    )
    warehouse.overwrite(catalog.OPTIONS, options_df, buckets=model.order_buckets)


def report_missing_options(model: Model, warehouse: Warehouse) -> None:
    """Report orders with no stored option for their historical route, and diagnose those with no options at all."""
    orders_df = model.orders
    unpriced_df = funnel.orders_without_historical_option(
        orders_df, warehouse.read(catalog.OPTIONS)
    )
    report(warehouse, {"orders_without_historical_option": unpriced_df})

    no_options_df = warehouse.read("quality.orders_without_historical_option").filter(
        "NOT has_options"
    )
    unroutable_df = orders_df.join(no_options_df, "order_id", "left_semi")
    report(
        warehouse,
        {
            "orders_without_options": funnel.orders_without_options(
                unroutable_df, model.routing
            )
        },
    )


def store_dimensions(
    model: Model, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Build the eight dimensions. Strict mode fails if a carrier has more than one type."""
    silver_network = model.network

    def run_checks(outputs: Tables) -> Tables:
        audit_df = quality.dimension_key_audit(
            {unqualified_name(table): df for table, df in outputs.items()}
        )
        return {
            "broken_dimension_keys": audit_df.filter("status = 'FAIL'"),
            "carrier_type_conflicts": quality.carrier_type_conflicts(
                silver_network.freight_rates
            ),
        }

    tables = {
        f"gold.{name}": df
        for name, df in all_dimensions(
            model.orders, model.options, silver_network
        ).items()
    }
    store_and_check(
        warehouse,
        tables,
        run_checks,
        stop=True,
        harmless=[] if strict else ["carrier_type_conflicts"],
    )


def store_facts(model: Model, warehouse: Warehouse, *, strict: bool = False) -> None:
    """Build the shipment, option and historical capacity facts. Strict mode fails on any data quality finding."""

    def run_checks(outputs: Tables) -> Tables:
        null_counts_df = quality.null_profile(
            outputs[catalog.SHIPMENTS], ["date_key", *ORDER_LIST.required_columns]
        )
        return {
            "repeated_shipments": quality.duplicate_keys(
                outputs[catalog.SHIPMENTS], ["order_id"]
            ),
            "shipment_columns_with_nulls": null_counts_df.filter("null_count > 0"),
            "invalid_option_costs": quality.invalid_option_costs(
                outputs[catalog.OPTION_FACT]
            ),
            "invalid_capacity_usage": quality.invalid_capacity_usage(
                outputs[catalog.HISTORICAL_USAGE]
            ),
        }

    tables = {
        catalog.OPTION_FACT: facts.fact_freight_cost_option(model.options),
        catalog.SHIPMENTS: model.shipments,
        catalog.HISTORICAL_USAGE: facts.fact_warehouse_capacity_usage(
            model.orders, model.network.wh_capacities
        ),
    }
    store_and_check(
        warehouse,
        tables,
        run_checks,
        stop=strict,
        buckets={catalog.SHIPMENTS: model.order_buckets},
    )


def store_plant_choices(model: Model, warehouse: Warehouse) -> None:
    """Rank the stored options once for reuse by the shipment fact, the assignment and its diagnostics."""
    ranked = choices.reduce_to_plant_choices(
        attach_line_ids(model.options, model.routing.lines), model.order_buckets
    )
    warehouse.overwrite(
        catalog.PLANT_CHOICES,
        choices.without_total_cost(ranked),
        buckets=model.order_buckets,
    )


def store_assignment(
    model: Model, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Assign orders subject to capacity constraints. Strict mode fails if no orders can be assigned."""
    choices_df = model.choices
    if strict and choices_df.filter("warehouse_daily_order_capacity > 0").isEmpty():
        raise DataQualityError({"all_orders_unassigned": model.orders.count()})
    routes_df = assign_routes(choices_df, model.routing, model.order_buckets)
    assignments_df = facts.fact_optimized_order_assignment(routes_df, model.shipments)
    report(
        warehouse,
        {"orders_assigned_twice": quality.duplicate_keys(assignments_df, ["order_id"])},
        stop=True,
    )
    warehouse.overwrite(
        catalog.ASSIGNMENTS, assignments_df, buckets=model.order_buckets
    )

    coverage = diagnostics.assignment_coverage(
        model.orders, warehouse.read(catalog.ASSIGNMENTS)
    ).first()
    log.info("of %s orders, %s are assigned and %s unassigned: coverage %s", *coverage)


def store_diagnostics(
    model: Model, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Store assignment diagnostics and return summary metrics. Strict mode fails if a plant exceeds its capacity."""
    orders_df = model.orders
    choices_df = model.choices
    assigned_df = model.grants
    plant_dates_df = diagnostics.plant_date_grid(orders_df, model.network.wh_capacities)
    usage_df = snapshot(
        diagnostics.fact_optimized_capacity_usage(
            plant_dates_df, choices_df, assigned_df
        ),
        compact=True,
    )

    def run_checks(outputs: Tables) -> Tables:
        is_greedy_issue = (
            f"constraint_diagnostic_reason = '{diagnostics.POTENTIAL_GREEDY_ISSUE}'"
        )
        return {
            "plant_days_over_capacity": outputs[catalog.OPTIMIZED_USAGE].filter(
                "is_capacity_exceeded"
            ),
            "potential_greedy_issues": outputs[catalog.UNASSIGNED].filter(
                is_greedy_issue
            ),
        }

    tables = {
        catalog.OPTIMIZED_USAGE: usage_df,
        catalog.UNASSIGNED: diagnostics.fact_unassigned_order_diagnostic(
            orders_df, choices_df, assigned_df, usage_df
        ),
        catalog.COMPARISON: diagnostics.fact_cost_comparison(
            model.shipments, choices_df, model.placements
        ),
    }
    store_and_check(
        warehouse, tables, run_checks, stop=strict, harmless=["potential_greedy_issues"]
    )
    return diagnostics.optimization_metrics(
        orders_df, assigned_df, warehouse.read(catalog.UNASSIGNED)
    )


def run_quality_gate(warehouse: Warehouse, *, strict: bool = False) -> DataFrame:
    """Run all fifteen quality checks on the stored tables and return the results.

    In strict mode, any FAIL raises `DataQualityError` after the results are written.
    """
    tables = {
        unqualified_name(table): (
            warehouse.read(table) if warehouse.is_stored(table) else None
        )
        for table in catalog.QUALITY_GATE_TABLES
    }
    reports = {GATE_RESULTS: quality_summary(warehouse.spark, tables)}
    if existing_tables := {name: df for name, df in tables.items() if df is not None}:
        reports["quality.table_row_counts"] = row_counts(existing_tables)
    warehouse.overwrite_all(reports)
    results_df = warehouse.read(GATE_RESULTS)
    if failures := {
        check.check_name: check.issue_count
        for check in results_df.filter("status = 'FAIL'").collect()
    }:
        log.warning("failed quality checks: %s", failures)
        if strict:
            raise DataQualityError(failures)
    return results_df


def store_summaries(
    model: Model, warehouse: Warehouse, tables: Collection[str] = catalog.SUMMARY_TABLES
) -> None:
    """Materialize the reporting summaries listed in `tables` (all by default)."""
    builders = {
        catalog.CARRIER_SUMMARY: lambda: summaries.carrier_cost_summary(
            model.assignments
        ),
        catalog.CUSTOMER_SUMMARY: lambda: summaries.customer_savings_summary(
            model.assignments
        ),
        catalog.ROUTE_SUMMARY: lambda: summaries.route_cost_summary(model.assignments),
        catalog.CAPACITY_SUMMARY: lambda: summaries.warehouse_capacity_summary(
            model.optimized_usage
        ),
        catalog.COMPARISON_SUMMARY: lambda: model.comparison,
    }
    warehouse.overwrite_all({table: builders[table]() for table in tables})


def publish(staging: Warehouse, warehouse: Warehouse) -> None:
    """Promote the staging tables and point the analyst and reporting views at them."""
    views.require_columns(staging, catalog.SERVING_COLUMNS)
    staging.require(catalog.REFRESH_TABLES)
    warehouse.publish(staging)
    run_concurrently(
        warehouse.spark,
        {table: partial(warehouse.register, table) for table in catalog.REFRESH_TABLES},
    )
    views.publish_layer_views(warehouse, catalog.MODEL_TABLES)
    views.publish_serving_views(warehouse, catalog.SERVING_COLUMNS)
