"""Quote each order row independently of all other orders."""

from pyspark.sql import DataFrame

from quayside.functions.frames import with_sql_columns
from quayside.operators.choices import attach_route_details, plant_choices
from quayside.operators.routing import RoutingTables
from quayside.runtime import snapshot

_QUOTE_COLUMNS = (
    "candidate_plant_code",
    "candidate_orig_port",
    "candidate_carrier",
    "candidate_transport_mode",
    "candidate_tpt_day_count",
    "total_logistics_cost",
)


def quote_orders(complete_orders: DataFrame, routing: RoutingTables) -> DataFrame:
    """Return each row's option count and its best option (null if it has none). Capacity is not enforced.

    Order ids may be duplicated, so each row is routed under a surrogate key. The snapshot materializes those keys,
    which are nondeterministic and could otherwise change on a task retry.
    """
    with_surrogate_key = with_sql_columns(
        complete_orders, quoted_id="order_id", order_id="monotonically_increasing_id()"
    )
    requests = snapshot(with_surrogate_key, routing.outlets.sparkSession)
    choices = with_sql_columns(
        plant_choices(requests, routing),
        option_count="sum(option_count) OVER (PARTITION BY order_id)",
    )
    best_options = attach_route_details(
        choices.filter("optimized_option_rank = 1"), routing
    )
    quotes = best_options.select("order_id", "option_count", *_QUOTE_COLUMNS)
    return requests.join(quotes, "order_id", "left").selectExpr(
        "quoted_id AS order_id",
        "order_date",
        "ingestion_timestamp",
        "coalesce(option_count, 0) AS valid_option_count",
        *_QUOTE_COLUMNS,
    )
