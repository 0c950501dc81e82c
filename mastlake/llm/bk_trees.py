"""Batched BK-trees over 64-bit values, built and searched level by level in NumPy.

A node has at most one child per Hamming distance, and every value in that child's subtree is at
that distance from the node. Trees are stored contiguously, each starting with its root.
"""

from collections.abc import Iterator

import numpy as np

from mastlake.llm.arrays import bit_distance, concat_ranges, start_offsets

_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 1 << 16


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Insert each tree's values in order and return each node's parent index, relative to its root."""
    roots = np.repeat(start_offsets(sizes), sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(values)))
    while len(pending):
        current_parents = parents[pending]
        edges = current_parents * _NUM_DISTANCES + bit_distance(
            values[pending], values[current_parents]
        )
        _, first_indices, edge_ids = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_ids]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return parents - roots


class BKForest:
    """Search index over the trees produced by `build_trees`."""

    def __init__(
        self, values: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._values = values
        self._roots = start_offsets(sizes)
        parents = parents + np.repeat(self._roots, sizes)
        children = np.flatnonzero(parents != np.arange(len(values)))
        edges = parents[children] * _NUM_DISTANCES + bit_distance(
            values[children], values[parents[children]]
        )
        self._children = children[np.argsort(edges)]
        # Prefix sum of edge counts by (node, distance), so any distance range maps to a slice of children.
        self._edges_before = np.zeros(len(values) * _NUM_DISTANCES + 1, np.int32)
        self._edges_before[edges + 1] = 1
        self._edges_before.cumsum(out=self._edges_before)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, value) index pairs within `radius`, in batches; query i searches `tree_ids[i]`.

        By the triangle inequality, only edges within `radius` of the query-to-node distance can lead to a match.
        """
        stack = [(np.arange(len(queries)), self._roots[tree_ids])]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > _VISITS_AT_ONCE:
                stack.append((query_ids[_VISITS_AT_ONCE:], nodes[_VISITS_AT_ONCE:]))
                query_ids = query_ids[:_VISITS_AT_ONCE]
                nodes = nodes[:_VISITS_AT_ONCE]
            distance = bit_distance(queries[query_ids], self._values[nodes]).astype(
                np.int64
            )
            if (is_match := distance <= radius).any():
                yield query_ids[is_match], nodes[is_match]
            child_starts = self._edges_before[
                nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            end_keys = nodes * _NUM_DISTANCES + np.minimum(
                distance + radius + 1, _NUM_DISTANCES
            )
            child_counts = self._edges_before[end_keys] - child_starts
            if child_counts.any():
                stack.append(
                    (
                        np.repeat(query_ids, child_counts),
                        self._children[concat_ranges(child_starts, child_counts)],
                    )
                )
