"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier))
            - component
        ):
            component = component | frontier
        unvisited -= component
        components.add(frozenset(component))
    return components


def group_by_label(pairs: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def page_rank(
    edges: list[tuple[str, str, int]], iterations: int = 20
) -> dict[str, float]:
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = defaultdict(int)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def distance_km(origin, destination) -> float:
    """Return the haversine distance in km between two objects with `longitude` and `latitude`."""
    lat_term = math.sin(math.radians(destination.latitude - origin.latitude) / 2) ** 2
    lon_term = math.sin(math.radians(destination.longitude - origin.longitude) / 2) ** 2
    cos_lat_product = math.cos(math.radians(origin.latitude)) * math.cos(
        math.radians(destination.latitude)
    )
    return (
        2 * 6371 * math.asin(math.sqrt(min(1, lat_term + cos_lat_product * lon_term)))
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]
