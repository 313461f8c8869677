import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quayside.functions.components import connected_components
from quayside.functions.numbering import (
    RANGE_ID_COLUMN,
    assign_range_ids,
    number_rows,
    top_n_rows,
)
from tests.support.compare import values


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with AQE partition coalescing disabled, so small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def skewed(spread):
    return spread.range(3_000).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 50)) AS team", "id"
    )


def test_rows_are_numbered_across_partitions(skewed):
    assert values(number_rows(skewed, [F.desc("id")]), "position", "id") == [
        (n + 1, 2_999 - n) for n in range(3_000)
    ]


def test_row_numbers_restart_for_each_group(skewed):
    team_counts, expected = Counter(), []
    for team, row_id in values(skewed):
        team_counts[team] += 1
        expected.append((team, row_id, team_counts[team]))
    assert (
        values(number_rows(skewed, ["id"], within=["team"]), "team", "id", "position")
        == expected
    )


def test_skewed_group_is_split_into_multiple_ranges(skewed):
    range_sizes_df = (
        assign_range_ids(skewed, ["team", "id"]).groupBy(RANGE_ID_COLUMN).count()
    )
    assert max(row["count"] for row in range_sizes_df.collect()) < 1_000


def test_top_n_returns_all_rows_when_fewer_than_n(spark):
    assert values(top_n_rows(spark.range(2), 5, [F.desc("id")])) == [(1, 1), (2, 0)]


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    )


def test_connected_components_match_reference_on_path_star_and_random_graphs(spread):
    rng = random.Random(0)
    edges = [
        *pairwise(f"a{n:04}" for n in range(400)),
        *pairwise(f"b{n}" for n in rng.sample(range(400), 400)),
    ]
    edges += [(f"c{n}", "cz") for n in range(300)]
    edges += [(f"d{rng.randrange(400)}", f"d{rng.randrange(400)}") for _ in range(250)]
    edges += [("", "Ｗ"), ("\U0001f3ed", "Ｗ"), ("alone", "alone")]
    assert values(
        connected_components(spread.createDataFrame(edges))
    ) == reference_connected_components(edges)
