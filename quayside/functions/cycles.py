"""Negative cycle detection using join-based Bellman-Ford relaxation, for graphs too large for a single task."""

from pyspark.sql import DataFrame

from quayside.functions.frames import (
    with_sql_columns,
    top_row_per_key,
    join_skewed,
    union_all,
)
from quayside.runtime import snapshot

_PATH_WEIGHT_EXPR = """aggregate(
    path,
    struct(0L AS major, 0D AS minor),
    (sum, edge) -> struct(sum.major + edge.major AS major, sum.minor + edge.minor AS minor))"""


def negative_cycles(edges: DataFrame) -> DataFrame:
    """Return at least one negative cycle per `group` that has any, as a `path` of edge structs and its `weight`.

    Edges are directed from `source` to `target`. Weights are compared by their integer `major` part, then by `minor`.
    Each node tracks the shortest simple path ending at it, and each iteration extends only newly improved paths.
    """
    edges = snapshot(edges.selectExpr("group", "source AS node", "struct(*) AS edge"))

    def filter_negative_paths(paths: DataFrame) -> DataFrame:
        """Keep only negative paths. This is safe: every negative cycle has a rotation with all prefixes negative."""
        return with_sql_columns(paths, weight=_PATH_WEIGHT_EXPR).filter(
            "weight < struct(0L AS major, 0D AS minor)"
        )

    frontier = filter_negative_paths(
        edges.selectExpr("group", "edge.target AS node", "array(edge) AS path")
    )
    best_paths = frontier.limit(0)
    cycles = [frontier.limit(0)]
    while True:
        candidates = union_all(
            [
                with_sql_columns(best_paths, is_new="false"),
                with_sql_columns(frontier, is_new="true"),
            ]
        )
        priority_expr = "struct(-weight.major, -weight.minor, NOT is_new)"
        best_paths = snapshot(
            top_row_per_key(candidates, ["group", "node"], priority_expr)
        )
        if best_paths.filter("is_new").isEmpty():
            return union_all(cycles).select("group", "path", "weight")
        extended = with_sql_columns(
            join_skewed(edges, best_paths.filter("is_new"), ["group", "node"]),
            loop_start="int(array_position(path.source, edge.target))",
        ).selectExpr(
            "group",
            "edge.target AS node",
            "concat(slice(path, greatest(loop_start, 1), size(path)), array(edge)) AS path",
            "loop_start > 0 AS is_cycle",
        )
        extended = snapshot(filter_negative_paths(extended))
        cycles.append(extended.filter("is_cycle"))
        frontier = join_skewed(
            extended, cycles[-1].select("group").distinct(), ["group"], "left_anti"
        ).drop("is_cycle")
