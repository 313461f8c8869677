"""Approximate nearest neighbour search by Euclidean distance, with one vantage-point tree per shard.

Vectors are hash-partitioned on id and embedding into shards of bounded size, so neither identical vectors nor a
frequent id can skew a task. A search combines as many trees as fit in a task into a shard group (the `shelf` column)
and streams blocks of queries through each group. A block carries its results from tree to tree, so later trees are
pruned with a tighter radius. Results from all shard groups are merged per query. Nothing is broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_sql_columns, union_all
from quayside.llm.plans import materialize
from quayside.llm.vantage_tree import Nearest, VantageTree

_INDEX_SCHEMA = "shard long, dimension int, ids binary, points binary, vantages binary, radii binary"
# With the default shard size, a shard group uses at most 64 MB.
_TREES_PER_SHARD_GROUP = 16


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 19, leaf_size: int = 128
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, with one tree per row. It can be saved as a regular table.

    Each shard holds about `shard_values` vector components. Rows with a null id are ignored, as are vectors that are
    null, empty, all zero, or contain a null or non-finite component. Each vector dimension gets separate trees.
    """

    def build_tree(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        points = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        tree = VantageTree.build(table["vec_id"].to_numpy(), points, leaf_size)
        serialized = {name: [array.tobytes()] for name, array in vars(tree).items()}
        return pa.table({"shard": [key[0]], "dimension": [key[1]]} | serialized)

    return materialize(
        _assign_vector_groups(vectors, "shard", shard_values)
        .groupBy("shard", "dimension")
        .applyInArrow(build_tree, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.5,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score` (exact distance).

    `queries` has the same columns and validity rules as the indexed vectors. A query matches only vectors of the same
    dimension, and never its own id. Ties are broken by the smaller id. For duplicate ids, the nearest row is used.

    With `factor` 1 the search is exact. Larger values prune more, and each returned distance is at most `factor` times
    the true distance at that rank. Use `recall` to measure the accuracy loss on a given dataset.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be 1 at least")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    # Use smaller shard groups for a small index to preserve parallelism.
    num_groups = math.ceil(
        num_shards / min(math.isqrt(num_shards), _TREES_PER_SHARD_GROUP)
    )
    assigned = _assign_vector_groups(queries, "block", block_values)
    blocks = aggregate(
        assigned,
        ["block", "dimension"],
        asked="collect_list(struct(vec_id, embedding))",
    ).selectExpr(
        "dimension", "asked.vec_id AS query_ids", "flatten(asked.embedding) AS queries"
    )
    replicated_blocks = with_sql_columns(
        blocks, shelf=f"explode(sequence(0, {num_groups - 1}))"
    )
    work = union_all(
        [with_sql_columns(index, shelf=f"int(shard % {num_groups})"), replicated_blocks]
    ).repartitionById(num_groups, "shelf")
    trees_first = work.sortWithinPartitions(
        "shelf", "dimension", F.asc_nulls_last("shard")
    )
    candidates = trees_first.mapInArrow(
        partial(_search_shard_groups, k, factor),
        "query_id long, vec_id long, score double",
    )
    deduplicated = aggregate(candidates, ["query_id", "vec_id"], score="min(score)")
    # Spark keeps only the top k rows per query in each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "true AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[0]


def _assign_vector_groups(
    vectors: DataFrame, group_column: str, values_per_group: int
) -> DataFrame:
    """Return valid vectors with `dimension` and a hashed `group_column` of about `values_per_group` components each."""
    valid = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    ).filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    id_stats = aggregate(
        valid, ["vec_id"], copies="count(*)", components="sum(size(embedding))"
    )
    max_copies, total_values = id_stats.selectExpr(
        "coalesce(max(copies), 1)", "coalesce(sum(components), 1)"
    ).first()
    # Duplicate rows would all hash to one group. They do not affect results, and are dropped map-side before shuffling.
    deduplicated = valid.distinct() if max_copies > 1 else valid
    group_expr = f"pmod(xxhash64(vec_id, embedding), {math.ceil(total_values / values_per_group)})"
    return with_sql_columns(
        deduplicated, dimension="size(embedding)", **{group_column: group_expr}
    )


def _search_shard_groups(
    k: int, factor: float, work: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load the trees of each shard group and dimension, then stream its query blocks. Tree rows must come first."""
    rows = (row for batch in work for row in batch.to_struct_array())
    for (_, dimension), group_rows in groupby(
        rows, lambda row: (row["shelf"].as_py(), row["dimension"].as_py())
    ):
        trees = []
        for row in group_rows:
            if row["shard"].is_valid:
                trees.append(_deserialize_tree(row, dimension))
                continue
            queries = row["queries"].values.to_numpy().reshape(-1, dimension)
            nearest = Nearest(row["query_ids"].values.to_numpy(), queries, k)
            for tree in trees:
                tree.improve(nearest, factor)
            query_ids = np.repeat(nearest.query_ids, nearest.filled.sum(axis=1))
            ids = nearest.ids[nearest.filled]
            distances = nearest.distances[nearest.filled]
            yield pa.record_batch(
                {"query_id": query_ids, "vec_id": ids, "score": distances}
            )


def _deserialize_tree(row: pa.StructScalar, dimension: int) -> VantageTree:
    points, vantages, radii = (
        np.frombuffer(row[name].as_py()) for name in ("points", "vantages", "radii")
    )
    ids = np.frombuffer(row["ids"].as_py(), np.int64)
    return VantageTree(
        ids, points.reshape(-1, dimension), vantages.reshape(-1, dimension), radii
    )
