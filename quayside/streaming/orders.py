"""Streaming jobs that maintain current orders and plant-day capacity alerts from raw order rows.

Both jobs keep each order's current version in Spark's state store, using the same aggregation as the batch
job. There is no watermark, because corrections must be applied no matter how late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.frames import (
    aggregate,
    with_sql_columns,
    distinct_dates,
    union_all,
)
from quayside.operators import orders
from quayside.runtime import snapshot
from quayside.sources.warehouse import Warehouse
from quayside.streaming.sinks import AppendTable, UpsertTable, start_stream

_PLANT_DAY_KEY = ["order_date", "plant_code"]


class OrderUpsertSink:
    """Upserts one row per order ID, regardless of arrival order, and quarantines rejected or incomplete rows."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.orders = UpsertTable(warehouse, "live.orders", ["order_id"])
        self.quarantine = AppendTable(warehouse, "live.quarantined_order_rows")

    def start(
        self, bronze_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of bronze order rows."""
        updates_df = orders.track_current_orders(
            orders.silver_orders(orders.cast_orders(bronze_df)),
            version_count="count(*)",
            first_ingestion_timestamp="min(ingestion_timestamp)",
        )
        return [
            start_stream(
                updates_df,
                self.warehouse,
                "order_upserts",
                self.orders.upsert,
                output_mode="update",
                interval=interval,
            ),
            start_stream(
                bronze_df,
                self.warehouse,
                "order_quarantine",
                self.quarantine_batch,
                interval=interval,
            ),
        ]

    def quarantine_batch(self, bronze_df: DataFrame, batch_id: int) -> None:
        typed_df = orders.cast_orders(bronze_df)
        invalid_dfs = [
            orders.rejected_orders(typed_df),
            orders.incomplete_orders(orders.silver_orders(typed_df)),
        ]
        self.quarantine.append(union_all(invalid_dfs), batch_id)


class CapacityAlertSink:
    """Maintains alerts for the plant-days whose current orders exceed the plant's capacity.

    Each batch re-aggregates the plant-days that its orders move into or out of, so a correction can clear an alert,
    and weights never drift the way a running sum with retractions would. The state tracks every date an order has
    had, so a batch reads only those dates from the history.
    """

    def __init__(self, warehouse: Warehouse, capacities_df: DataFrame):
        self.warehouse = warehouse
        self.capacities = capacities_df.select("plant_code", "daily_order_capacity")
        self.loads = UpsertTable(
            warehouse,
            "live.plant_day_orders",
            [*_PLANT_DAY_KEY, "order_id"],
            cluster_by="order_date",
        )
        self.alerts = UpsertTable(warehouse, "live.capacity_alerts", _PLANT_DAY_KEY)

    def start(
        self, bronze_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Consume a stream of bronze order rows."""
        current_df = orders.track_current_orders(
            orders.silver_orders(orders.cast_orders(bronze_df)),
            dates="collect_set(order_date)",
            may_have_moved="min(order_date) < max(order_date) OR min(plant_code) < max(plant_code)",
        )
        updates_df = current_df.select(
            *self.loads.keys, "weight", "dates", "may_have_moved"
        )
        return [
            start_stream(
                updates_df,
                self.warehouse,
                "capacity_alerts",
                self.update_batch,
                output_mode="update",
                interval=interval,
            )
        ]

    def update_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Move each updated order to its current plant-day, then recompute alerts for the affected plant-days."""
        updates_df = snapshot(updates_df, self.warehouse.spark)
        dates = distinct_dates(updates_df, "explode(dates)")
        changes_df = with_sql_columns(
            updates_df.drop("dates", "may_have_moved"), has_left="false"
        )
        if batch_id > 0:
            move_candidates_df = updates_df.filter("may_have_moved").select("order_id")
            previous_df = self.loads.read(
                before=batch_id, matching=move_candidates_df, within=dates
            )
            stale_df = previous_df.join(changes_df, self.loads.keys, "left_anti")
            changes_df = changes_df.unionByName(
                snapshot(with_sql_columns(stale_df, has_left="true"))
            )
        self.loads.upsert(changes_df, batch_id, delete_where="has_left")

        affected_days_df = changes_df.select(*_PLANT_DAY_KEY).distinct()
        totals_df = aggregate(
            union_all(
                [
                    self.loads.read(
                        before=batch_id + 1, matching=affected_days_df, within=dates
                    ),
                    affected_days_df,
                ]
            ),
            _PLANT_DAY_KEY,
            order_count="count(order_id)",
            total_weight="sum(weight)",
        )
        utilization_df = totals_df.join(self.capacities, "plant_code").selectExpr(
            *_PLANT_DAY_KEY,
            "daily_order_capacity",
            "order_count",
            "total_weight",
            "order_count - daily_order_capacity AS excess_orders",
        )
        self.alerts.upsert(
            utilization_df,
            batch_id,
            delete_where="order_count = 0 OR excess_orders <= 0",
        )
