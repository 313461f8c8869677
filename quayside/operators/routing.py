"""Generate and price all feasible shipping options for each order.

An option combines a plant that stocks the product, a port linked to that plant, and a tariff line from that port
matching the order's destination, service level and weight. The plant must have a cost and a capacity, and a plant
with vendor-managed inventory (VMI) serves only its listed customers.

The plant tables are pre-joined before the join to orders, and the fan-out to ports and tariff lines happens
after the last shuffle. There are no broadcast hints: every network table except the tariff grows with the business,
so Spark broadcasts a table only while it is small enough, and otherwise shuffles it and splits skewed keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns, join_skewed
from quayside.operators.network import Network
from quayside.runtime import fits_broadcast, snapshot, snapshot_all
from quayside.sources.buckets import Buckets

OPTION_COLUMNS = (
    "order_id",
    "order_date",
    "customer",
    "product_id",
    "dest_port",
    "unit_quant",
    "weight",
    "service_level",
    "ship_ahead_day_count",
    "ship_late_day_count",
    "historical_plant_code",
    "historical_orig_port",
    "historical_carrier",
    "historical_tpt_day_count",
    "candidate_plant_code",
    "candidate_orig_port",
    "candidate_carrier",
    "candidate_transport_mode",
    "candidate_carrier_type",
    "candidate_tpt_day_count",
    "freight_min_weight_quant",
    "freight_max_weight_quant",
    "freight_min_cost",
    "freight_rate",
    "warehouse_cost_per_unit",
    "warehouse_daily_order_capacity",
    "is_vmi_customer",
    "is_candidate_plant_vmi_restricted",
    "is_historical_option",
    "freight_cost",
    "warehouse_handling_cost",
    "total_logistics_cost",
)

# Tie-breakers for a plant's tariff lines with equal cost and transit time.
LINE_ORDER = (
    "candidate_carrier",
    "candidate_orig_port",
    "candidate_transport_mode",
    "freight_min_weight_quant",
    "freight_max_weight_quant",
    "freight_min_cost",
    "freight_rate",
    "candidate_carrier_type",
)

HAS_WAREHOUSE_TERMS = (
    "warehouse_cost_per_unit IS NOT NULL AND warehouse_daily_order_capacity IS NOT NULL"
)

_HISTORICAL_ROUTE = ("plant_code", "orig_port", "carrier", "tpt_day_count")


@dataclass(frozen=True)
class RoutingTables:
    """Network lookup tables prepared for joining to orders.

    `outlets` has one row per product and stocking plant, with the plant's ports and warehouse terms (null if
    missing). `lines` is the tariff renamed to the option schema, with a `line_id` that increases in
    `LINE_ORDER`. The ids are only valid within one materialized copy of `lines`.
    """

    outlets: DataFrame
    vmi_customers: DataFrame
    lines: DataFrame


def prepare_routing(network: Network) -> RoutingTables:
    """Build and snapshot the order-independent routing tables.

    Accurate size statistics let Spark choose which tables to broadcast before shuffling any orders.
    """
    return RoutingTables(**snapshot_all(routing_tables(network)))


def routing_tables(network: Network) -> dict[str, DataFrame]:
    """Return the `RoutingTables` fields by name. Materialize them before use so the line ids are stable."""
    plant_products = network.products_per_plant.selectExpr(
        "product_id", "plant_code AS candidate_plant_code"
    )
    plant_products = attach_warehouse_terms(
        plant_products, network.wh_costs, network.wh_capacities
    )
    tariff_lines = network.freight_rates.selectExpr(
        "orig_port AS candidate_orig_port",
        "dest_port",
        "service_level",
        "carrier AS candidate_carrier",
        "mode_dsc AS candidate_transport_mode",
        "carrier_type AS candidate_carrier_type",
        "tpt_day_count AS candidate_tpt_day_count",
        "min_weight_quant AS freight_min_weight_quant",
        "max_weight_quant AS freight_max_weight_quant",
        "min_cost AS freight_min_cost",
        "rate AS freight_rate",
    )
    return {
        "outlets": _attach_ports(
            _flag_vmi_plants(plant_products, network.vmi_customers), network.plant_ports
        ),
        "vmi_customers": network.vmi_customers.select("plant_code", "customer"),
        "lines": with_sql_columns(
            tariff_lines.orderBy(*LINE_ORDER), line_id="monotonically_increasing_id()"
        ),
    }


def valid_shipping_options(
    orders: DataFrame, routing: RoutingTables, *, by_order: bool | Buckets = False
) -> DataFrame:
    """Return all feasible, priced options for each order. Capacity is included but not yet enforced.

    Set `by_order` if the next step ranks or groups by order, so the required shuffle happens before the
    fan-out to ports and tariff lines. Pass a `Buckets` spec instead if the options will be written bucketed.
    In that case `orders` must hold current orders, with one row per id, and may be read twice.
    """
    return (
        priced_routes(orders, routing, by_order=by_order)
        .filter("is_customer_admitted")
        .selectExpr(*OPTION_COLUMNS)
    )


def priced_routes(
    orders: DataFrame, routing: RoutingTables, *, by_order: bool | Buckets = False
) -> DataFrame:
    """Return priced options before VMI filtering; `is_customer_admitted` flags those that pass the rule."""
    outlets = routing.outlets.filter(f"ports IS NOT NULL AND {HAS_WAREHOUSE_TERMS}")
    if isinstance(by_order, Buckets) and not fits_broadcast(outlets):
        candidates = _candidates_in_buckets(
            orders, outlets, routing.vmi_customers, by_order
        )
    else:
        candidates = candidate_plants(
            _flag_vmi_customers(orders, routing.vmi_customers), outlets
        )
        candidates = apply_vmi_rules(candidates, routing.vmi_customers)
    if isinstance(by_order, Buckets):
        candidates = by_order.deal(candidates)
    elif by_order:
        candidates = candidates.repartition("order_id")
    return flag_historical_option(
        price_options(match_rate_bands(candidate_ports(candidates), routing.lines))
    )


def candidate_plants(
    orders: DataFrame, outlets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to outlets on product, renaming the actual route columns to `historical_*`."""
    return _with_historical_route(orders).join(outlets, "product_id", how)


def _with_historical_route(orders: DataFrame) -> DataFrame:
    return orders.withColumnsRenamed(
        {column: f"historical_{column}" for column in _HISTORICAL_ROUTE}
    )


def _candidates_in_buckets(
    orders: DataFrame, outlets: DataFrame, vmi_customers: DataFrame, buckets: Buckets
) -> DataFrame:
    """Compute `candidate_plants` with VMI flags when `outlets` is too large to broadcast.

    Full order rows stay in their buckets. Only their keys are shuffled for the product join and then joined back.
    If the plant attributes and VMI lists can be broadcast, they are added last, so one row per order is shuffled back.
    """
    plants = snapshot(outlets.drop("product_id").distinct())

    def join_plant_attributes(df: DataFrame) -> DataFrame:
        enriched = join_skewed(
            _flag_vmi_customers(df, vmi_customers), plants, ["candidate_plant_code"]
        )
        return apply_vmi_rules(enriched, vmi_customers)

    def join_orders(df: DataFrame) -> DataFrame:
        bucketed = buckets.deal(df.drop("product_id", "customer")).hint("shuffle_hash")
        return _with_historical_route(orders).join(bucketed, "order_id")

    plant_products = outlets.select("product_id", "candidate_plant_code")
    order_keys = orders.select("order_id", "product_id", "customer")
    if fits_broadcast(plants) and fits_broadcast(vmi_customers):
        plants_by_product = aggregate(
            plant_products.repartition("product_id"),
            ["product_id"],
            codes="collect_list(candidate_plant_code)",
        )
        matched_orders = join_orders(
            join_skewed(order_keys, plants_by_product, ["product_id"])
        )
        return join_plant_attributes(
            with_sql_columns(
                matched_orders, candidate_plant_code="explode(codes)"
            ).drop("codes")
        )
    return join_orders(
        join_plant_attributes(candidate_plants(order_keys, plant_products))
    )


def candidate_ports(candidates: DataFrame) -> DataFrame:
    """Explode candidates to one row per plant port, or a single row with a null port if there are none."""
    return with_sql_columns(
        candidates, candidate_orig_port="explode_outer(ports)"
    ).drop("ports")


def _attach_ports(plant_products: DataFrame, plant_ports: DataFrame) -> DataFrame:
    """Add the plant's `ports` array. Plant-port pairs are distinct, so its size is bounded by the port count."""
    port_links = plant_ports.withColumnRenamed("plant_code", "candidate_plant_code")
    ports_by_plant = aggregate(
        port_links, ["candidate_plant_code"], ports="sort_array(collect_list(port))"
    )
    return join_skewed(plant_products, ports_by_plant, ["candidate_plant_code"], "left")


def attach_warehouse_terms(
    candidates: DataFrame, costs: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Add the candidate plant's handling cost per unit and daily capacity. Both are null if either is missing."""
    plant_key_expr = "plant_code AS candidate_plant_code"
    plant_costs = costs.selectExpr(
        plant_key_expr, "cost_per_unit AS warehouse_cost_per_unit"
    )
    plant_capacities = capacities.selectExpr(
        plant_key_expr, "daily_order_capacity AS warehouse_daily_order_capacity"
    )
    return join_skewed(
        candidates,
        plant_costs.join(plant_capacities, "candidate_plant_code"),
        ["candidate_plant_code"],
        "left",
    )


def apply_vmi_rules(candidates: DataFrame, vmi_customers: DataFrame) -> DataFrame:
    """Add `is_customer_admitted`. VMI restricts plants, not customers: any customer may use an unrestricted plant."""
    allowed_pairs = vmi_customers.selectExpr(
        "plant_code AS candidate_plant_code", "customer"
    )
    if fits_broadcast(allowed_pairs):
        flagged = _flag_membership(candidates, allowed_pairs, "is_customer_admitted")
    else:
        # The lookup requires a shuffle, so skip it for unrestricted plants, which account for most candidates.
        restricted = _flag_membership(
            candidates.filter("is_candidate_plant_vmi_restricted"),
            allowed_pairs,
            "is_customer_admitted",
        )
        unrestricted = with_sql_columns(
            candidates.filter("is_candidate_plant_vmi_restricted IS NOT TRUE"),
            is_customer_admitted="false",
        )
        flagged = restricted.unionByName(unrestricted)
    return with_sql_columns(
        flagged,
        is_customer_admitted="is_customer_admitted OR NOT is_candidate_plant_vmi_restricted",
    )


def _flag_vmi_plants(candidates: DataFrame, vmi_customers: DataFrame) -> DataFrame:
    vmi_plants = vmi_customers.selectExpr(
        "plant_code AS candidate_plant_code"
    ).distinct()
    return _flag_membership(candidates, vmi_plants, "is_candidate_plant_vmi_restricted")


def _flag_vmi_customers(orders: DataFrame, vmi_customers: DataFrame) -> DataFrame:
    return _flag_membership(
        orders, vmi_customers.select("customer").distinct(), "is_vmi_customer"
    )


def _flag_membership(df: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Flag rows that match `lookup` on all of its columns. The rows of `lookup` must be distinct."""
    joined = join_skewed(
        df, lookup.selectExpr("*", f"true AS {flag_column}"), lookup.columns, "left"
    )
    return with_sql_columns(joined, **{flag_column: f"{flag_column} IS NOT NULL"})


def match_rate_bands(
    candidates: DataFrame, tariff_lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join candidates to tariff lines on lane, service level and weight band (bounds inclusive).

    This is a binned range join: each line is exploded into the weight buckets its band overlaps, and the bucket is
    part of the join key. A candidate is then compared only with bands near its weight, not every band on its lane.
    """
    weight_buckets_expr = f"sequence({_weight_bucket_sql('freight_min_weight_quant')}, {_weight_bucket_sql('freight_max_weight_quant')})"
    lane_aliases = {
        column: f"line_{column}"
        for column in ("candidate_orig_port", "dest_port", "service_level")
    }
    binned_lines = with_sql_columns(
        tariff_lines, line_weight_class=f"explode({weight_buckets_expr})"
    ).withColumnsRenamed(lane_aliases)
    conditions = [
        *(
            f"{candidate_column} = {line_column}"
            for candidate_column, line_column in lane_aliases.items()
        ),
        f"{_weight_bucket_sql('weight')} = line_weight_class",
        "weight >= freight_min_weight_quant AND weight <= freight_max_weight_quant",
    ]
    return candidates.join(binned_lines, F.expr(" AND ".join(conditions)), how).drop(
        "line_weight_class", *lane_aliases.values()
    )


def attach_line_ids(options: DataFrame, tariff_lines: DataFrame) -> DataFrame:
    """Add `line_id` to stored options by joining on all other tariff line columns."""
    return join_skewed(
        options,
        tariff_lines,
        [column for column in tariff_lines.columns if column != "line_id"],
    )


def _weight_bucket_sql(weight_expr: str) -> str:
    """Return SQL for a log2 weight bucket, from 1 kg to about 1,000 tonnes. The first and last are open-ended."""
    return f"int(log2(least(greatest({weight_expr}, 1), 1e6)))"


def freight_charge_sql(weight_expr: str) -> str:
    """Return SQL for the freight charge on a weight in kg, subject to the tariff line's minimum charge."""
    return f"greatest(freight_min_cost, {weight_expr} * freight_rate)"


def price_options(options: DataFrame) -> DataFrame:
    """Add weight-based freight cost, per-unit handling cost and their total, without rounding."""
    priced = with_sql_columns(
        options,
        freight_cost=freight_charge_sql("weight"),
        warehouse_handling_cost="unit_quant * warehouse_cost_per_unit",
    )
    return with_total_cost(priced)


def with_total_cost(options: DataFrame) -> DataFrame:
    """Add the sum of freight and handling costs."""
    return with_sql_columns(
        options, total_logistics_cost="freight_cost + warehouse_handling_cost"
    )


def flag_historical_option(options: DataFrame) -> DataFrame:
    """Flag options matching the historical plant, port and carrier; null if the port is unknown and the rest match."""
    conditions = (
        f"candidate_{column} = historical_{column}"
        for column in ("plant_code", "orig_port", "carrier")
    )
    return with_sql_columns(options, is_historical_option=" AND ".join(conditions))
