"""Approximate statistics from mergeable sketches. Each partition shuffles a fixed-size summary instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_sql_columns
from quayside.functions.measures import year_month

# A quantile's rank error is at most 1/2,000 of its group's row count.
_QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers give a standard error below 1%.
_HLL_BITS = 14
# The frequent-items sketch has a count error of at most 3.5/16,384 of the row count, about 0.02%.
_TRACKED_ITEMS = 10_000


def lane_cost_quantiles(options: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of option cost per lane and service level."""
    lane_keys = ["candidate_orig_port", "dest_port", "service_level"]
    quantiles = aggregate(
        options,
        lane_keys,
        option_count="count(*)",
        costs=f"approx_percentile(total_logistics_cost, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return with_sql_columns(
        quantiles, p50_cost="costs[0]", p90_cost="costs[1]", p99_cost="costs[2]"
    ).drop("costs")


def carrier_reach(options: DataFrame) -> DataFrame:
    """Estimate the distinct orders, customers and products each carrier could serve, monthly and overall ('all')."""
    metric_columns = {
        "approx_orders": "order_id",
        "approx_customers": "customer",
        "approx_products": "product_id",
    }
    group_keys = ["candidate_carrier", "year_month"]
    # Hash the values first because the sketch ignores empty strings, which are valid codes.
    monthly_sketches = aggregate(
        with_sql_columns(options, year_month=year_month("order_date")),
        group_keys,
        option_count="count(*)",
        **{
            name: f"hll_sketch_agg(xxhash64({column}), {_HLL_BITS})"
            for name, column in metric_columns.items()
        },
    )
    return aggregate(
        with_sql_columns(
            monthly_sketches, year_month="explode(array(year_month, 'all'))"
        ),
        group_keys,
        option_count="sum(option_count)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in metric_columns
        },
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Return each column's non-null values whose estimated share of all rows is at least `min_share`."""
    top_k = int(1 / min_share) + 1
    map_entries = ", ".join(
        f"'{column}', approx_top_k({column}, {top_k}, {_TRACKED_ITEMS})"
        for column in columns
    )
    return (
        aggregate(df, [], total_rows="count(*)", tops=f"map({map_entries})")
        .selectExpr("total_rows", "explode(tops) AS (key_column, items)")
        .selectExpr(
            "key_column", "inline(items) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {min_share} * total_rows")
    )
