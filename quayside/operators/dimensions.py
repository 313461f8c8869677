"""The eight conformed dimensions of the star schema. All except the date dimension use natural keys."""

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, union_all
from quayside.functions.measures import date_key, year_month
from quayside.operators.network import Network
from quayside.runtime import snapshot

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_id",
    "dim_customer": "customer",
    "dim_plant": "plant_code",
    "dim_port": "port",
    "dim_carrier": "carrier",
    "dim_transport_mode": "transport_mode",
    "dim_service_level": "service_level",
}


def all_dimensions(
    orders: DataFrame, options: DataFrame, network: Network
) -> dict[str, DataFrame]:
    """Build all eight dimensions, keyed by name. The options are scanned once for their few distinct plants and ports."""
    locations_expr = """
        stack(2, historical_plant_code, NULL, NULL, NULL, NULL, historical_orig_port, candidate_orig_port, dest_port)
        AS (historical_plant_code, historical_orig_port, candidate_orig_port, dest_port)
    """
    locations = snapshot(options.selectExpr(locations_expr).distinct())
    return {
        "dim_date": dim_date(orders),
        "dim_product": dim_product(orders, network.products_per_plant),
        "dim_customer": dim_customer(orders, network.vmi_customers),
        "dim_plant": dim_plant(
            locations.dropna(subset="historical_plant_code"), network
        ),
        "dim_port": dim_port(locations),
        "dim_carrier": dim_carrier(orders, network.freight_rates),
        "dim_transport_mode": dim_transport_mode(network.freight_rates),
        "dim_service_level": dim_service_level(orders, network.freight_rates),
    }


def dim_date(orders: DataFrame) -> DataFrame:
    """Return the distinct order dates with their calendar attributes. Gaps are not filled."""
    return _distinct_values("order_date", orders).selectExpr(
        f"{date_key('order_date')} AS date_key",
        "order_date",
        "year(order_date) AS calendar_year",
        "quarter(order_date) AS calendar_quarter",
        "month(order_date) AS month_number",
        "date_format(trunc(order_date, 'month'), 'MMMM') AS month_name",
        f"{year_month('order_date')} AS year_month",
    )


def dim_product(orders: DataFrame, products_per_plant: DataFrame) -> DataFrame:
    """Return the distinct products that are ordered or stocked."""
    return _distinct_values("product_id", orders, products_per_plant)


def dim_customer(orders: DataFrame, vmi_customers: DataFrame) -> DataFrame:
    """Return the distinct customers in the orders or the VMI list, flagging those listed for a VMI plant."""
    customers = union_all(
        [orders.select("customer"), vmi_customers.select("customer", "plant_code")]
    )
    return aggregate(customers, ["customer"], is_vmi_customer="count(plant_code) > 0")


def dim_plant(options: DataFrame, network: Network) -> DataFrame:
    """Return the network's plants and those that shipped an order with options, with their cost and capacity."""
    plants = union_all(
        [
            network.wh_costs.select("plant_code", "cost_per_unit"),
            network.wh_capacities.select("plant_code", "daily_order_capacity"),
            network.plant_ports.select("plant_code"),
            network.products_per_plant.select("plant_code"),
            options.selectExpr("historical_plant_code AS plant_code"),
        ]
    )
    return aggregate(
        plants,
        ["plant_code"],
        cost_per_unit="max(cost_per_unit)",
        daily_order_capacity="max(daily_order_capacity)",
    )


def dim_port(options: DataFrame) -> DataFrame:
    """Return the ports referenced by the options, flagged as origin, destination or both."""
    roles = options.selectExpr(
        "stack(3, candidate_orig_port, true, historical_orig_port, true, dest_port, false) AS (port, is_origin)"
    )
    return aggregate(
        roles.filter("port IS NOT NULL"),
        ["port"],
        is_origin_port="bool_or(is_origin)",
        is_destination_port="bool_or(NOT is_origin)",
    )


def dim_carrier(orders: DataFrame, freight_rates: DataFrame) -> DataFrame:
    """Return the carriers in the orders or the tariff. The type is null unless all of a carrier's lines share it."""
    lines = freight_rates.selectExpr("carrier", "carrier_type", "true AS is_line")
    has_consistent_type = (
        "count(carrier_type) = count(is_line) AND min(carrier_type) = max(carrier_type)"
    )
    return aggregate(
        union_all([_distinct_values("carrier", orders), lines]),
        ["carrier"],
        carrier_type=f"if({has_consistent_type}, min(carrier_type), NULL)",
    )


def dim_transport_mode(freight_rates: DataFrame) -> DataFrame:
    """Return the distinct transport modes in the tariff."""
    return freight_rates.selectExpr("mode_dsc AS transport_mode").distinct()


def dim_service_level(orders: DataFrame, freight_rates: DataFrame) -> DataFrame:
    """Return the distinct service levels in the orders or the tariff."""
    return _distinct_values("service_level", orders, freight_rates)


def _distinct_values(column: str, *tables: DataFrame) -> DataFrame:
    return union_all(table.select(column) for table in tables).distinct()
