"""Tests for vantage-point tree search, using brute-force search as the reference."""

import numpy as np
import pytest

from quayside.llm import queries, sql
from quayside.llm.neighbours import build_index, recall, search
from quayside.llm.vantage_tree import Nearest, VantageTree
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_tables_equal, run_sql, values


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def brute_force_neighbours(
    points: np.ndarray, query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1)).tolist()
    return sorted(
        (distance, vec_id)
        for vec_id, distance in enumerate(distances)
        if vec_id != query_id
    )[:k]


def test_larger_factor_reduces_comparisons_within_error_bound():
    points = np.random.default_rng(0).normal(size=(5_000, 6))
    ids = np.arange(0, 5_000, 50)
    tree = VantageTree.build(np.arange(5_000), points, leaf_size=16)
    expected = np.array([brute_force_neighbours(points, query_id) for query_id in ids])
    exact, default, coarse = (
        tree.search(ids, points[ids], 10, factor) for factor in (1, 1.5, 6)
    )

    assert exact.ids.tolist() == expected[:, :, 1].tolist()
    assert (
        coarse.compared < default.compared < exact.compared < len(ids) * len(points) / 2
    )
    assert (
        np.mean(
            [
                np.isin(approx_ids, exact_ids)
                for approx_ids, exact_ids in zip(default.ids, exact.ids)
            ]
        )
        >= 0.9
    )
    assert (coarse.ids != exact.ids).any() and (
        coarse.distances <= 6 * exact.distances
    ).all()


def test_factor_one_is_exact_across_shards_with_ties_and_skew(spark):
    points = np.random.default_rng(1).integers(1, 6, size=(900, 3)).astype(float)
    points[::3] = 2
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    index_df = build_index(vectors_df, shard_values=500, leaf_size=8)
    assert index_df.count() > 4
    assert values(
        search(
            index_df, vectors_df.filter("vec_id % 50 = 0"), factor=1, block_values=20
        )
    ) == [
        (query_id, rank, vec_id, distance)
        for query_id in range(0, 900, 50)
        for rank, (distance, vec_id) in enumerate(
            brute_force_neighbours(points, query_id), 1
        )
    ]


def test_sharing_candidates_across_trees_is_exact_and_improves_pruning():
    points = np.random.default_rng(2).normal(size=(8_000, 6))
    ids = np.arange(0, 8_000, 100)
    trees = [
        VantageTree.build(np.arange(shard, 8_000, 8), points[shard::8], leaf_size=16)
        for shard in range(8)
    ]
    nearest = Nearest(ids, points[ids], 10)
    for tree in trees:
        tree.improve(nearest, factor=1)
    assert nearest.ids.tolist() == [
        [vec_id for _, vec_id in brute_force_neighbours(points, query_id)]
        for query_id in ids
    ]
    assert nearest.compared < 0.8 * sum(
        tree.search(ids, points[ids], 10, 1).compared for tree in trees
    )


def test_recall_stays_high_with_many_shards_and_heavy_pruning(spark):
    points = (
        np.random.default_rng(3)
        .normal(size=(20_000, 4))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, embedding array<float>"
    )
    index_df = build_index(vectors_df, shard_values=300, leaf_size=8)
    assert index_df.count() >= 256
    actual = set(
        values(
            search(index_df, vectors_df.filter("vec_id % 200 = 0")),
            "query_id",
            "vec_id",
        )
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 20_000, 200)
        for _, vec_id in brute_force_neighbours(points, query_id)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_duplicate_ids_and_rows_do_not_skew_shards_or_repeat_in_results(spark):
    unique_rows = [(vec_id, [float(vec_id), 1.0]) for vec_id in range(2, 302)]
    vectors_df = make_vectors_df(
        spark,
        [
            *unique_rows,
            *[(0, [2.0, 1.25])] * 300,
            *((1, [2.0, 1.5 + n / 1024]) for n in range(300)),
        ],
    )
    index_df = build_index(vectors_df, shard_values=200, leaf_size=8)
    assert max(values(index_df.selectExpr("length(ids) div 8"))) < (120,)
    neighbours_df = search(index_df, vectors_df.filter("vec_id = 2"), k=4, factor=1)
    assert values(neighbours_df, "vec_id", "score") == [
        (0, 0.25),
        (1, 0.5),
        (3, 1.0),
        (4, 2.0),
    ]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 1.0]),
        (11, [4.0, 5.0]),
        (11, [4.0, 5.0]),
        (12, [1.0, 1.0, 1.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows]
    )
    assert values(search(build_index(vectors_df), vectors_df)) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]


def test_empty_input_returns_no_neighbours_and_invalid_factor_raises(spark):
    empty_df = make_vectors_df(spark, [])
    assert search(build_index(empty_df), empty_df).isEmpty()
    with pytest.raises(ValueError):
        search(empty_df, empty_df, factor=0.5)


def test_query_meets_recall_target_and_exact_search_matches_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    expected = run_sql(sql.EXACT_NEIGHBOURS, input_dir)
    vectors_df = queries.read_table(spark, input_dir, "embeddings")
    assert (
        recall(
            queries.nearest_embeddings(spark, input_dir),
            spark.createDataFrame(expected),
        )
        >= 0.9
    )
    assert_tables_equal(
        search(
            build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0"), factor=1
        ),
        expected,
    )
