"""Connected components of an edge table.

Implements the star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
converges in few iterations even on long chains. Between shuffles, each partition also runs union-find on its local
edges, so it emits at most one outgoing edge even for a high-degree node.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, join_skewed
from quayside.runtime import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `edges` must have two columns of the same type. The smallest node of each component gets no row of its own.
    """
    links = snapshot(
        _union_find_per_partition(
            edges.toDF("node", "component").filter("node != component").distinct()
        )
    )
    while not _has_converged(links):
        links = snapshot(
            _union_find_per_partition(
                _union_find_per_partition(_link_to_grandparents(links)).repartition(
                    "node"
                )
            )
        )
    return links


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    parents = aggregate(
        links, ["node"], grandparent="min(component)"
    ).withColumnRenamed("node", "component")
    with_grandparents = join_skewed(links, parents, ["component"], "left")
    return with_grandparents.selectExpr(
        "node", "coalesce(grandparent, component) AS component"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and no node is both a parent and a child."""
    endpoints = links.selectExpr("stack(2, node, 1, component, 0) AS (node, is_child)")
    return (
        aggregate(endpoints, ["node"], roles="sum(is_child) + max(1 - is_child)")
        .filter("roles > 1")
        .isEmpty()
    )


def _union_find_per_partition(links: DataFrame) -> DataFrame:
    return links.mapInArrow(_union_find, links.schema)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while node in parent:
            grandparent = parent.get(parent[node], parent[node])
            parent[node] = grandparent
            node = grandparent
        return node

    for batch in batches:
        for endpoints in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=batch.schema
        )
