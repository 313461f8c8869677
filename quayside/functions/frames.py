"""Shared DataFrame helpers."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def aggregate(rows: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by `keys` and compute each Spark SQL aggregate, aliased to its keyword."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def with_sql_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a Spark SQL expression over the existing ones."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def top_row_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the top row per key, sorted descending by `order_by` and then the non-key columns, with nulls last.

    Spark keeps only the top row per key in each input partition before the shuffle, so hot keys add no extra cost.
    """
    non_key_columns = [column for column in rows.columns if column not in keys]
    window = Window.partitionBy(*keys).orderBy(
        F.expr(order_by).desc(), *map(F.desc, non_key_columns)
    )
    return (
        rows.withColumn("standing", F.row_number().over(window))
        .filter("standing = 1")
        .drop("standing")
    )


def streaming_top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, **measures: str
) -> DataFrame:
    """Compute `top_row_per_key` as an aggregation for stateful streaming, with additional `measures` per key."""
    non_key_columns = [column for column in rows.columns if column not in keys]
    top_rows = aggregate(
        rows,
        keys,
        winner=f"max(struct({order_by} AS precedence, {', '.join(non_key_columns)}))",
        **measures,
    )
    return top_rows.selectExpr(
        *(column if column in keys else f"winner.{column}" for column in rows.columns),
        *measures,
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on keys that may be heavily skewed in `rows`.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A lookup that was just grouped by the same keys would prevent this.
    Null-safe equality makes Spark shuffle on derived keys, which no adjacent operator shares.
    """
    lookup_keys = {key: f"{key}_of_lookup" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{key} <=> {lookup_key}" for key, lookup_key in lookup_keys.items()
        )
    )
    return rows.join(lookup.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )


def distinct_dates(
    rows: DataFrame, date_expr: str = "order_date"
) -> list[datetime.date]:
    """Return the sorted distinct values of a Spark SQL date expression. Dates are few enough to collect safely."""
    return sorted(date for (date,) in rows.selectExpr(date_expr).distinct().collect())


def prevent_filter_pushdown(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, preventing filters on the computed `columns` from being pushed below their projection.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would
    parse each cell several times. It does not push down filters on generator output.
    """
    other_columns = [column for column in rows.columns if column not in columns]
    return rows.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    ).selectExpr(*rows.columns)


def matching_names_expr(conditions: Mapping[str, str]) -> str:
    """Build a Spark SQL expression for the array of names whose condition is true, in the given order."""
    candidates = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({candidates}))"


def row_counts(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return one row per table, including empty tables, with its name in `label_column` and its `row_count`."""
    return union_all(
        rows.selectExpr(f"'{name}' AS {label_column}", "count(*) AS row_count")
        for name, rows in tables.items()
    )
