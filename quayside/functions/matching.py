"""Capacitated minimum-cost assignment of items to targets, for a small group within a single task."""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from math import inf


def solve_min_cost_assignment(
    item_costs: Sequence[Mapping[Hashable, int]], capacities: Mapping[Hashable, int]
) -> list[Hashable]:
    """Return each item's target in a minimum-cost assignment. All items must share a target with capacity for all.

    Items are added one at a time along a shortest augmenting path, largest cost spread first to reduce reassignments.
    The search runs over targets, not items: an edge between two targets reassigns the item with the smallest cost
    increase. Potentials on saturated targets keep every edge's reduced cost non-negative.
    """
    remaining = dict(capacities)
    potential = defaultdict(int)
    assignment = [None] * len(item_costs)
    move_heaps = defaultdict(list)
    # Outgoing edges per target, ordered by a lower bound on cost. A hub has thousands, but a search needs only a few.
    edge_heaps, lower_bounds = defaultdict(list), {}

    def push_edge(target: Hashable, neighbor: Hashable, cost: int) -> None:
        if cost < lower_bounds.get((target, neighbor), inf):
            lower_bounds[target, neighbor] = cost
            heappush(edge_heaps[target], (cost, neighbor))

    def assign(item: int, target: Hashable) -> None:
        assignment[item] = target
        for neighbor, cost in item_costs[item].items():
            if neighbor != target:
                heappush(
                    move_heaps[target, neighbor],
                    (cost - item_costs[item][target], item),
                )
                push_edge(
                    target,
                    neighbor,
                    cost - item_costs[item][target] + potential[neighbor],
                )

    def find_outgoing_edges(
        target: Hashable, limit: float
    ) -> list[tuple[int, Hashable, int]]:
        """Return (cost, neighbor, item) for edges below `limit`, up to the first that reaches spare capacity."""
        edges = []
        while edge_heaps[target] and edge_heaps[target][0][0] < limit:
            bound, neighbor = heappop(edge_heaps[target])
            if lower_bounds.get((target, neighbor)) != bound:
                continue
            del lower_bounds[target, neighbor]
            queue = move_heaps[target, neighbor]
            while queue and assignment[queue[0][1]] != target:
                heappop(queue)
            if queue:
                edges.append((queue[0][0] + potential[neighbor], neighbor, queue[0][1]))
                if remaining.get(neighbor):
                    limit = min(limit, edges[-1][0])
        for cost, neighbor, _ in edges:
            push_edge(target, neighbor, cost)
        return edges

    for new_item, costs in sorted(
        enumerate(item_costs), key=lambda entry: -_cost_spread(entry[1])
    ):
        distance = {target: cost + potential[target] for target, cost in costs.items()}
        incoming_item = dict.fromkeys(costs, new_item)
        shortest, path_end = min(
            (dist, target) for target, dist in distance.items() if remaining.get(target)
        )
        frontier = [(dist, target) for target, dist in distance.items()]
        visited = []
        heapify(frontier)
        while frontier[0][0] < shortest:
            dist, target = heappop(frontier)
            if dist > distance[target]:
                continue
            visited.append(target)
            for cost, neighbor, moved_item in find_outgoing_edges(
                target, shortest - dist + potential[target]
            ):
                if (new_dist := dist - potential[target] + cost) < min(
                    shortest, distance.get(neighbor, inf)
                ):
                    distance[neighbor], incoming_item[neighbor] = new_dist, moved_item
                    heappush(frontier, (new_dist, neighbor))
                    if remaining.get(neighbor):
                        shortest, path_end = new_dist, neighbor

        for visited_target in visited:
            potential[visited_target] += shortest - distance[visited_target]
        remaining[path_end] -= 1
        while path_end is not None:
            moved_item = incoming_item[path_end]
            previous_target = assignment[moved_item]
            assign(moved_item, path_end)
            path_end = previous_target
    return assignment


def _cost_spread(costs: Mapping[Hashable, int]) -> int:
    return max(costs.values()) - min(costs.values())
