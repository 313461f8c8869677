"""Validate and deduplicate raw order rows into one current version per order.

bronze -> typed -> silver (valid measures, integer ids) -> complete -> current
                \\-> rejected                            \\-> incomplete \\-> superseded
"""

from pyspark.sql import DataFrame

from quayside.functions import cells
from quayside.functions.frames import (
    aggregate,
    with_sql_columns,
    prevent_filter_pushdown,
    top_row_per_key,
    join_skewed,
    matching_names_expr,
    streaming_top_row_per_key,
)
from quayside.functions.sieve import Sieve
from quayside.runtime import snapshot
from quayside.schemas import ORDER_LIST
from quayside.sources.buckets import Buckets

# Validation rules for the measures of a shippable order. Failures are reported in this order.
_MEASURE_RULES = {
    "unit_quant": "unit_quant > 0",
    "weight": "weight > 0",
    "tpt_day_count": "tpt_day_count >= 0",
    "ship_ahead_day_count": "ship_ahead_day_count >= 0",
    "ship_late_day_count": "ship_late_day_count >= 0",
}
_ALL_RULES = " AND ".join(_MEASURE_RULES.values())
_IS_VALID = f"({_ALL_RULES}) IS TRUE"
_IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in ORDER_LIST.required_columns
)


def cast_orders(bronze: DataFrame) -> DataFrame:
    """Standardize codes and cast dates and numbers, keeping every row. Unparseable values become null."""
    return cells.cast_bronze_columns(bronze, ORDER_LIST)


def silver_orders(typed: DataFrame) -> DataFrame:
    """Keep rows with valid measures and canonicalize their ids. Duplicates and nulls in other columns are retained."""
    return canonicalize_order_id(
        prevent_filter_pushdown(typed, list(_MEASURE_RULES)).filter(_IS_VALID)
    )


def rejected_orders(typed: DataFrame) -> DataFrame:
    """Return exactly the rows that `silver_orders` drops, with the reject reason and the failed measures."""
    return with_sql_columns(
        prevent_filter_pushdown(typed, list(_MEASURE_RULES)).filter(
            f"NOT ({_IS_VALID})"
        ),
        reject_reason=f"if(({_ALL_RULES}) IS FALSE, 'RULE_FAILED', 'NULL_MEASURE')",
        failed_columns=matching_names_expr(
            {column: f"({rule}) IS NOT TRUE" for column, rule in _MEASURE_RULES.items()}
        ),
    )


def canonicalize_order_id(orders: DataFrame) -> DataFrame:
    """Round ids to integer strings, since spreadsheets export them as floats: '42', '41.5' and '4.2E1' become '42'."""
    return with_sql_columns(with_canonical_id(orders), order_id="canonical_id").drop(
        "canonical_id"
    )


def with_canonical_id(orders: DataFrame) -> DataFrame:
    """Add a `canonical_id` column derived from the raw `order_id`, unless it already exists."""
    return (
        orders
        if "canonical_id" in orders.columns
        else with_sql_columns(orders, canonical_id=cells.integer_text("order_id"))
    )


def complete_orders(silver: DataFrame) -> DataFrame:
    """Return the silver rows with every value required for routing; only the origin port may be null."""
    return prevent_filter_pushdown(silver, ORDER_LIST.required_columns).filter(
        _IS_COMPLETE
    )


def incomplete_orders(silver: DataFrame) -> DataFrame:
    """Return exactly the rows that `complete_orders` drops, with the same schema as `rejected_orders`."""
    return with_sql_columns(
        silver.filter(f"NOT ({_IS_COMPLETE})"),
        reject_reason="'INCOMPLETE'",
        failed_columns=matching_names_expr(
            {column: f"{column} IS NULL" for column in ORDER_LIST.required_columns}
        ),
    )


def current_orders(silver: DataFrame, buckets: Buckets | None = None) -> DataFrame:
    """Return the latest complete version of each order. Ties go to the greatest row, compared column by column.

    Pass the output's `buckets` to share one shuffle between deduplication and bucketing, unless there is a hot key.
    """
    versions = complete_orders(silver)
    if buckets and not buckets.has_hot_key:
        versions = buckets.deal(versions)
    return top_row_per_key(versions, ["order_id"], "ingestion_timestamp")


def track_current_orders(silver: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute `current_orders` on a stream. `agg_exprs` are extra Spark SQL aggregates over an order's complete versions."""
    return streaming_top_row_per_key(
        complete_orders(silver), ["order_id"], "ingestion_timestamp", **agg_exprs
    )


def track_first_versions(silver: DataFrame) -> DataFrame:
    """Track the earliest complete version of each order in a stream, breaking ties like `current_orders`.

    `is_new` is true if no earlier micro-batch contained the order. Batch timestamps are unique and stable on replay.
    """
    with_batch_time = with_sql_columns(
        complete_orders(silver), batch_time="current_timestamp()"
    )
    earliest_first_expr = "-unix_micros(ingestion_timestamp)"
    is_new_expr = "min(batch_time) = max(batch_time)"
    return streaming_top_row_per_key(
        with_batch_time, ["order_id"], earliest_first_expr, is_new=is_new_expr
    ).drop("batch_time")


def excluded_orders(silver: DataFrame) -> DataFrame:
    """Return the distinct superseded or incomplete silver rows, each with its `quarantine_reason` and `row_count`."""
    # Nearly all orders are unique and complete. Counting ids first avoids shuffling their full rows.
    duplicate_ids = snapshot(
        aggregate(silver, ["order_id"], versions="count(*)").filter("versions > 1")
    )
    prefiltered = (
        Sieve(duplicate_ids, "order_id")
        .flag(silver, "may_repeat")
        .filter(f"may_repeat OR NOT ({_IS_COMPLETE})")
    )
    with_version_counts = join_skewed(
        prefiltered.drop("may_repeat"), duplicate_ids, ["order_id"], "left"
    )
    candidates = with_version_counts.filter(
        f"versions > 1 OR NOT ({_IS_COMPLETE})"
    ).drop("versions")
    candidate_counts = snapshot(
        aggregate(candidates, silver.columns, copies="count(*)")
    )
    signed_counts = candidate_counts.unionByName(
        with_sql_columns(current_orders(candidate_counts.drop("copies")), copies="-1")
    )
    excluded = aggregate(signed_counts, silver.columns, row_count="sum(copies)").filter(
        "row_count > 0"
    )
    return with_sql_columns(
        excluded, quarantine_reason=f"if({_IS_COMPLETE}, 'SUPERSEDED', 'INCOMPLETE')"
    )


def ingestion_counts_by_file(typed: DataFrame) -> DataFrame:
    """Count the total, rejected, incomplete and complete rows per source file."""
    flagged = with_sql_columns(
        canonicalize_order_id(typed), is_valid=_IS_VALID, is_complete=_IS_COMPLETE
    )
    return aggregate(
        flagged,
        ["source_file_path"],
        bronze_rows="count(*)",
        rejected_rows="count_if(NOT is_valid)",
        incomplete_rows="count_if(is_valid AND NOT is_complete)",
        complete_rows="count_if(is_valid AND is_complete)",
    )
