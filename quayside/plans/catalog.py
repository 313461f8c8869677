"""Warehouse table names and the column contract for reporting tools."""

from quayside.operators.dimensions import DIMENSION_KEYS
from quayside.schemas import NETWORK_SHEETS, SHEETS

BRONZE_TABLES = tuple(f"bronze.{sheet.table}" for sheet in SHEETS)

SILVER_ORDERS = "silver.order_list"
NETWORK_TABLES = tuple(f"silver.{sheet.table}" for sheet in NETWORK_SHEETS)
OPTIONS = "silver.valid_shipping_options"

DIMENSION_TABLES = tuple(f"gold.{name}" for name in DIMENSION_KEYS)
SHIPMENTS = "gold.fact_order_shipment"
OPTION_FACT = "gold.fact_freight_cost_option"
HISTORICAL_USAGE = "gold.fact_warehouse_capacity_usage"
FACT_TABLES = (SHIPMENTS, OPTION_FACT, HISTORICAL_USAGE)

ASSIGNMENTS = "optimization.fact_optimized_order_assignment"
OPTIMIZED_USAGE = "optimization.fact_optimized_capacity_usage"
UNASSIGNED = "optimization.fact_unassigned_order_diagnostic"
COMPARISON = "optimization.fact_cost_comparison"
DIAGNOSTIC_TABLES = (OPTIMIZED_USAGE, UNASSIGNED, COMPARISON)

CARRIER_SUMMARY = "materialized.carrier_cost_summary"
CUSTOMER_SUMMARY = "materialized.customer_savings_summary"
ROUTE_SUMMARY = "materialized.route_cost_summary"
CAPACITY_SUMMARY = "materialized.warehouse_capacity_summary"
COMPARISON_SUMMARY = "materialized.historical_vs_optimized_summary"
SUMMARY_TABLES = (
    CARRIER_SUMMARY,
    CUSTOMER_SUMMARY,
    ROUTE_SUMMARY,
    CAPACITY_SUMMARY,
    COMPARISON_SUMMARY,
)

# Intermediate tables, stored only to pass data between stages.
CURRENT_ORDERS = "silver.current_orders"
ROUTING_TABLES = ("routing.outlets", "routing.vmi_customers", "routing.lines")
PLANT_CHOICES = "optimization.plant_choices"

MISSING_OPTION_TABLES = (
    "quality.orders_without_historical_option",
    "quality.orders_without_options",
)

MODEL_TABLES = (*DIMENSION_TABLES, *FACT_TABLES, ASSIGNMENTS, *DIAGNOSTIC_TABLES)
QUALITY_GATE_TABLES = (SILVER_ORDERS, OPTIONS, *MODEL_TABLES)
REFRESH_TABLES = (
    SILVER_ORDERS,
    *NETWORK_TABLES,
    OPTIONS,
    *MODEL_TABLES,
    *SUMMARY_TABLES,
)

# Schema contract for reporting tools: the columns of each serving view, in order.
SERVING_COLUMNS = {
    "gold.dim_date": (
        "date_key",
        "order_date",
        "calendar_year",
        "calendar_quarter",
        "month_number",
        "month_name",
        "year_month",
    ),
    "gold.dim_product": ("product_id",),
    "gold.dim_customer": ("customer", "is_vmi_customer"),
    "gold.dim_plant": ("plant_code", "cost_per_unit", "daily_order_capacity"),
    "gold.dim_port": ("port", "is_origin_port", "is_destination_port"),
    "gold.dim_carrier": ("carrier", "carrier_type"),
    "gold.dim_transport_mode": ("transport_mode",),
    "gold.dim_service_level": ("service_level",),
    SHIPMENTS: (
        "order_id",
        "date_key",
        "order_date",
        "customer",
        "product_id",
        "plant_code",
        "orig_port",
        "dest_port",
        "carrier",
        "service_level",
        "unit_quant",
        "weight",
        "tpt_day_count",
        "ship_ahead_day_count",
        "ship_late_day_count",
        "historical_freight_cost",
        "historical_warehouse_handling_cost",
        "historical_total_logistics_cost",
    ),
    ASSIGNMENTS: (
        "order_id",
        "date_key",
        "order_date",
        "customer",
        "product_id",
        "dest_port",
        "service_level",
        "unit_quant",
        "weight",
        "historical_plant_code",
        "historical_orig_port",
        "historical_carrier",
        "historical_tpt_day_count",
        "optimized_plant_code",
        "optimized_orig_port",
        "optimized_carrier",
        "optimized_transport_mode",
        "optimized_carrier_type",
        "optimized_tpt_day_count",
        "optimized_option_rank",
        "is_lowest_cost_option",
        "is_vmi_customer",
        "is_candidate_plant_vmi_restricted",
        "optimized_warehouse_daily_order_capacity",
        "historical_freight_cost",
        "historical_warehouse_handling_cost",
        "historical_total_cost",
        "optimized_freight_cost",
        "optimized_warehouse_handling_cost",
        "optimized_total_cost",
        "estimated_savings",
        "savings_percentage",
    ),
    UNASSIGNED: (
        "order_id",
        "date_key",
        "order_date",
        "customer",
        "product_id",
        "dest_port",
        "service_level",
        "unit_quant",
        "weight",
        "historical_plant_code",
        "historical_orig_port",
        "historical_carrier",
        "valid_option_count",
        "candidate_plant_count",
        "candidate_plants",
        "full_candidate_plant_count",
        "available_candidate_plant_count",
        "minimum_available_option_cost",
        "constraint_diagnostic_reason",
    ),
    COMPARISON_SUMMARY: (
        "comparison_scope",
        "historical_order_count",
        "orders_with_valid_options",
        "orders_with_optimized_assignment",
        "orders_unassigned_under_constraints",
        "orders_compared",
        "orders_without_historical_cost",
        "assignment_coverage_percentage",
        "historical_total_cost",
        "optimized_total_cost",
        "estimated_savings",
        "savings_percentage",
    ),
    CUSTOMER_SUMMARY: (
        "customer",
        "optimized_order_count",
        "historical_total_cost",
        "optimized_total_cost",
        "estimated_savings",
        "savings_percentage",
        "average_order_savings_percentage",
    ),
    CARRIER_SUMMARY: (
        "optimized_carrier",
        "optimized_carrier_type",
        "optimized_transport_mode",
        "optimized_order_count",
        "total_unit_quantity",
        "total_weight",
        "historical_total_cost",
        "optimized_total_cost",
        "estimated_savings",
        "savings_percentage",
        "average_optimized_order_cost",
    ),
    CAPACITY_SUMMARY: (
        "plant_code",
        "active_date_count",
        "candidate_order_count",
        "optimized_order_count",
        "unassigned_candidate_order_count",
        "assigned_elsewhere_candidate_order_count",
        "optimized_total_unit_quantity",
        "optimized_total_weight",
        "average_daily_order_capacity",
        "average_optimized_capacity_usage_ratio",
        "average_candidate_capacity_pressure_ratio",
        "total_remaining_order_capacity",
        "capacity_exceeded_day_count",
    ),
    ROUTE_SUMMARY: (
        "optimized_plant_code",
        "optimized_orig_port",
        "dest_port",
        "optimized_carrier",
        "optimized_transport_mode",
        "service_level",
        "optimized_order_count",
        "total_unit_quantity",
        "total_weight",
        "average_optimized_tpt_day_count",
        "historical_total_cost",
        "optimized_total_cost",
        "estimated_savings",
        "savings_percentage",
    ),
}
