"""Input models for jobs: tables are either computed on demand or read from the output of earlier stages."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import choices, diagnostics, facts, orders
from quayside.operators.allocation import grant_slots, granted_routes
from quayside.operators.network import Network, clean_network, clean_table
from quayside.operators.routing import (
    RoutingTables,
    prepare_routing,
    valid_shipping_options,
    with_total_cost,
)
from quayside.plans import catalog
from quayside.runtime import bucketed_snapshot, run_concurrently, snapshot
from quayside.schemas import ORDER_LIST, Sheet
from quayside.sources.buckets import Buckets
from quayside.sources.inputs import read_bronze
from quayside.sources.warehouse import Warehouse, unqualified_name


class LiveModel:
    """Model tables built lazily from the bronze tables on first access.

    Tables with multiple consumers are snapshotted to avoid recomputing expensive steps. Large tables share the
    same bucketing on order ID, so downstream joins between them avoid a shuffle.
    """

    def __init__(self, bronze: Mapping[str, DataFrame]):
        self.bronze = bronze

    @classmethod
    def over(cls, spark: SparkSession, folder: str) -> "LiveModel":
        """Create a model from the bronze tables in `folder`."""
        return cls(read_bronze(spark, folder))

    @cached_property
    def order_buckets(self) -> Buckets:
        return Buckets.sized_for(self.bronze[ORDER_LIST.table], "order_id")

    @cached_property
    def typed_orders(self) -> DataFrame:
        return orders.cast_orders(self.bronze[ORDER_LIST.table])

    @cached_property
    def silver_orders(self) -> DataFrame:
        return orders.silver_orders(self.typed_orders)

    @cached_property
    def network(self) -> Network:
        return clean_network(self.bronze)

    def network_table(self, sheet: Sheet) -> DataFrame:
        """Build a single silver network table, for jobs that do not need the full network."""
        return clean_table(self.bronze[sheet.table], sheet)

    def scan_orders(self) -> DataFrame:
        """Return the current orders without snapshotting them, for jobs that read them only once."""
        return orders.current_orders(self.silver_orders)

    def scan_options(self, *, by_order: bool = False) -> DataFrame:
        """Return the valid shipping options without snapshotting them, for jobs that read them only once."""
        return valid_shipping_options(
            self.scan_orders(), prepare_routing(self.network), by_order=by_order
        )

    @cached_property
    def _orders_and_routing(self) -> tuple[DataFrame, RoutingTables]:
        """Build the current orders and routing tables concurrently.

        Callers need both, and the small network jobs can run alongside the large order job.
        """
        orders_df = orders.current_orders(self.silver_orders, self.order_buckets)
        jobs = {
            "orders": partial(bucketed_snapshot, orders_df, self.order_buckets),
            "routing": lambda: prepare_routing(self.network),
        }
        results = run_concurrently(self.typed_orders.sparkSession, jobs)
        return results["orders"], results["routing"]

    @property
    def orders(self) -> DataFrame:
        return self._orders_and_routing[0]

    @property
    def routing(self) -> RoutingTables:
        return self._orders_and_routing[1]

    @cached_property
    def options(self) -> DataFrame:
        return valid_shipping_options(self.orders, self.routing)

    @cached_property
    def choices(self) -> DataFrame:
        ranked_df = choices.plant_choices(self.orders, self.routing, self.order_buckets)
        return with_total_cost(
            bucketed_snapshot(choices.without_total_cost(ranked_df), self.order_buckets)
        )

    @cached_property
    def shipments(self) -> DataFrame:
        return facts.fact_order_shipment(
            self.orders, choices.historical_costs(self.choices)
        )

    @cached_property
    def grants(self) -> DataFrame:
        """The plant and rank of each assigned order. Avoids a join with `choices` when costs are not needed."""
        return grant_slots(self.choices, self.order_buckets)

    @cached_property
    def picks(self) -> DataFrame:
        return granted_routes(self.choices, self.grants, self.routing)

    @cached_property
    def assignments(self) -> DataFrame:
        """The optimized assignment fact. Each bucket fits in memory, so shuffle hash joins are used to avoid sorts."""
        shipments = facts.fact_order_shipment(
            self.orders, choices.historical_costs(self.choices).hint("shuffle_hash")
        )
        return facts.fact_optimized_order_assignment(
            self.picks.hint("shuffle_hash"), shipments
        )

    @cached_property
    def placements(self) -> DataFrame:
        """The plant, rank and cost of each assigned order: the only assignment columns the diagnostics need."""
        return self.picks.selectExpr(
            "order_id",
            "candidate_plant_code AS optimized_plant_code",
            "optimized_option_rank",
            "total_logistics_cost AS optimized_total_cost",
        )

    @cached_property
    def optimized_usage(self) -> DataFrame:
        plant_dates_df = diagnostics.plant_date_grid(
            self.orders, self.network.wh_capacities
        )
        return diagnostics.fact_optimized_capacity_usage(
            plant_dates_df, self.choices, self.grants
        )

    @cached_property
    def unassigned(self) -> DataFrame:
        capacity_df = snapshot(
            self.optimized_usage.select(
                "order_date", "plant_code", "remaining_order_capacity"
            )
        )
        return diagnostics.fact_unassigned_order_diagnostic(
            self.orders, self.choices, self.grants, capacity_df
        )

    @cached_property
    def comparison(self) -> DataFrame:
        return diagnostics.fact_cost_comparison(
            self.shipments, self.choices, self.placements
        )


class StoredModel:
    """Model tables read from a warehouse, so any stage can run independently in a later session."""

    def __init__(self, warehouse: Warehouse):
        self._read = warehouse.read

    @cached_property
    def order_buckets(self) -> Buckets:
        return Buckets.sized_for(self.silver_orders, "order_id")

    @property
    def silver_orders(self) -> DataFrame:
        return self._read(catalog.SILVER_ORDERS)

    @property
    def network(self) -> Network:
        return Network(
            **{
                unqualified_name(table): self._read(table)
                for table in catalog.NETWORK_TABLES
            }
        )

    @property
    def orders(self) -> DataFrame:
        return self._read(catalog.CURRENT_ORDERS)

    @property
    def routing(self) -> RoutingTables:
        return RoutingTables(
            **{
                unqualified_name(table): self._read(table)
                for table in catalog.ROUTING_TABLES
            }
        )

    @property
    def options(self) -> DataFrame:
        return self._read(catalog.OPTIONS)

    @property
    def choices(self) -> DataFrame:
        return with_total_cost(self._read(catalog.PLANT_CHOICES))

    @property
    def shipments(self) -> DataFrame:
        """The shipment fact, recomputed with a bucketed join so stages need not wait for the stored table."""
        return facts.fact_order_shipment(
            self.orders, choices.historical_costs(self.choices)
        )

    @property
    def assignments(self) -> DataFrame:
        return self._read(catalog.ASSIGNMENTS)

    grants = placements = assignments

    @property
    def optimized_usage(self) -> DataFrame:
        return self._read(catalog.OPTIMIZED_USAGE)

    @property
    def unassigned(self) -> DataFrame:
        return self._read(catalog.UNASSIGNED)

    @property
    def comparison(self) -> DataFrame:
        return self._read(catalog.COMPARISON)


Model = LiveModel | StoredModel
