"""Helpers for comparing Spark results with each other, with DuckDB results and with literal rows."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples in ascending order with nulls first, optionally selecting only `columns`."""
    table = _as_arrow(data)
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*column_values), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance because sums depend on the order of addition.
    """
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"columns {_column_types(actual)} instead of {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for found, wanted in zip(
        values(actual, *sort_columns), values(expected, *sort_columns)
    ):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{sort_columns}: {found} instead of {wanted}"


def physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffles in the plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
