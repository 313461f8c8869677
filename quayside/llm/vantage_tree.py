"""A vantage-point tree for batched k-nearest-neighbour search over the vectors of one shard.

Each internal node splits its points at their median distance from a vantage point (Yianilos, 1993). By the triangle
inequality, a query at distance d from that point is at least |d - median| away from every point on the other side.
"""

from dataclasses import dataclass

import numpy as np

from quayside.llm.batches import run_start_mask

# Tolerance that prevents floating-point rounding from breaking ties between distances.
_EPSILON = 1e-9


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree: node n has children 2n + 1 and 2n + 2, each with half its slice of `ids` and `points`."""

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        n_internal_nodes = (1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()) - 1
        vantages = np.empty((n_internal_nodes, points.shape[1]))
        radii = np.empty(n_internal_nodes)
        order = np.argsort(ids, kind="stable")
        spans = [(0, len(ids))]
        for node in range(n_internal_nodes):
            start, end = spans[node]
            middle = (start + end) // 2
            node_points = points[order[start:end]]
            # An outlying vantage point gives a wider spread of distances than a central one.
            vantages[node] = node_points[
                _distances(node_points, node_points[0]).argmax()
            ]
            distances = _distances(node_points, vantages[node])
            by_distance = np.argsort(distances, kind="stable")
            order[start:end], radii[node] = (
                order[start:end][by_distance],
                distances[by_distance[middle - start]],
            )
            spans += [(start, middle), (middle, end)]
        return cls(ids[order], points[order], vantages, radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float
    ) -> "Nearest":
        """Return the `k` nearest neighbours of each query within this tree."""
        nearest = Nearest(query_ids, queries, k)
        self.improve(nearest, factor)
        return nearest

    def improve(self, nearest: "Nearest", factor: float) -> None:
        """Merge neighbours from this tree into `nearest`, which may already hold results from other trees.

        A subtree is pruned when `factor` times its distance lower bound exceeds the current k-th nearest distance.
        """
        queries = nearest.queries
        initial_leaves = np.empty(len(queries), int)

        def search_initial_leaves(
            node: int, start: int, end: int, query_idx: np.ndarray
        ) -> None:
            if node >= len(self.radii):
                initial_leaves[query_idx] = node
                nearest.offer(query_idx, self.ids[start:end], self.points[start:end])
            elif len(query_idx):
                inside = (
                    _distances(queries[query_idx], self.vantages[node])
                    < self.radii[node]
                )
                search_initial_leaves(
                    2 * node + 1, start, (start + end) // 2, query_idx[inside]
                )
                search_initial_leaves(
                    2 * node + 2, (start + end) // 2, end, query_idx[~inside]
                )

        def search_subtree(
            node: int, start: int, end: int, query_idx: np.ndarray, bounds: np.ndarray
        ) -> None:
            can_improve = factor * bounds <= nearest.distances[query_idx, -1]
            query_idx = query_idx[can_improve]
            bounds = bounds[can_improve]
            if node >= len(self.radii):
                nearest.offer(
                    query_idx[initial_leaves[query_idx] != node],
                    self.ids[start:end],
                    self.points[start:end],
                )
            elif len(query_idx):
                distances = _distances(queries[query_idx], self.vantages[node])
                radius = self.radii[node]
                margin = distances - radius
                tolerance = _EPSILON * (distances + radius)
                search_subtree(
                    2 * node + 1,
                    start,
                    (start + end) // 2,
                    query_idx,
                    np.fmax(bounds, margin - tolerance),
                )
                search_subtree(
                    2 * node + 2,
                    (start + end) // 2,
                    end,
                    query_idx,
                    np.fmax(bounds, -margin - tolerance),
                )

        # Search each query's own leaf first to get a tight search radius before pruning.
        all_query_idx = np.arange(len(queries))
        search_initial_leaves(0, 0, len(self.ids), all_query_idx)
        search_subtree(0, 0, len(self.ids), all_query_idx, np.zeros(len(queries)))


class Nearest:
    """Running top-k neighbours per query, ordered by distance then id. Slots not yet `filled` have infinite distance."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self._squares = np.square(queries).sum(axis=1)
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0

    @property
    def filled(self) -> np.ndarray:
        return np.isfinite(self.distances)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Merge points into the top k: prefilter with a matrix product, then compute exact distances for the rest."""
        self.compared += len(query_idx) * len(ids)
        squared_norms = self._squares[query_idx, None] + np.square(points).sum(axis=1)
        too_far = (1 - _EPSILON) * squared_norms - 2 * (
            self.queries[query_idx] @ points.T
        ) > self.distances[query_idx, -1:] ** 2
        rows, columns = np.nonzero(~too_far & (self.query_ids[query_idx, None] != ids))
        if not len(rows):
            return
        k = self.ids.shape[1]
        updated_idx = np.unique(query_idx[rows])
        query_keys = np.append(np.repeat(updated_idx, k), query_idx[rows])
        distances = np.append(
            self.distances[updated_idx],
            _distances(self.queries[query_idx[rows]], points[columns]),
        )
        candidate_ids = np.append(self.ids[updated_idx], ids[columns])
        # Deduplicate each query's candidates by id, keeping the nearest.
        by_id = np.lexsort((distances, candidate_ids, query_keys))
        distances[
            by_id[
                ~(
                    run_start_mask(query_keys[by_id])
                    | run_start_mask(candidate_ids[by_id])
                )
            ]
        ] = np.inf
        order = np.lexsort((candidate_ids, distances, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.distances[updated_idx], self.ids[updated_idx] = (
            distances[top_k],
            candidate_ids[top_k],
        )


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))
