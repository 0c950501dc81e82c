"""Candidate generation and comparison for lines in the same tile, processing a batch of tiles at a time.

Subsets of a tile's members are stored as integer bitmasks with one bit per member.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from mastlake.llm.arrays import bit_distance, flatten_lists
from mastlake.operators.graphs import find_component_roots

_PAIRS_AT_ONCE = 1 << 18

# Takes the members' `clue` values and the tile bounds. Yields, per tile, each member's bitmask of earlier candidates.
CandidateGenerator = Callable[[pa.Array, list[int]], Iterator[list[int]]]


def within_radius(
    radius: int, fingerprints: pa.Array, bounds: list[int]
) -> Iterator[list[int]]:
    """Yield candidate bitmasks for pairs whose fingerprints are within Hamming distance `radius`."""
    for tile in np.split(fingerprints.to_numpy(), bounds[1:-1]):
        adjacency = np.packbits(
            bit_distance(tile[:, None], tile) <= radius, axis=1, bitorder="little"
        )
        yield [
            int.from_bytes(row.tobytes(), "little") & (1 << member) - 1
            for member, row in enumerate(adjacency)
        ]


def not_met_before(
    earlier_buckets: pa.ListArray, bounds: list[int]
) -> Iterator[list[int]]:
    """Yield candidate bitmasks for pairs that share none of their `earlier_buckets`."""
    buckets, counts = (array.tolist() for array in flatten_lists(earlier_buckets))
    bucket_iter = iter(buckets)
    for start, stop in pairwise(bounds):
        bucket_masks: dict[int, int] = {}
        candidate_masks = []
        for member, count in enumerate(counts[start:stop]):
            member_bit, seen_mask = 1 << member, 0
            for bucket in islice(bucket_iter, count):
                bucket_mask = bucket_masks.get(bucket, 0)
                bucket_masks[bucket] = bucket_mask | member_bit
                seen_mask |= bucket_mask
            candidate_masks.append(member_bit - 1 ^ seen_mask)
        yield candidate_masks


def merge_linked_groups(
    groups: np.ndarray,
    bounds: list[int],
    candidates: Iterator[list[int]],
    are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge groups that have linked candidates, mapping each 0-based group id to the smallest in its component.

    Candidates that are already connected are skipped. To benefit from this, each group starts with one
    candidate pair and compares more on each pass until none remain.
    """
    roots, pairs_per_group = np.arange(groups.max(initial=-1) + 1), 1
    pending = list(zip(bounds, candidates))
    while pending := [(start, tile) for start, tile in pending if any(tile)]:
        member_roots = roots[groups]
        root_ids = member_roots.tolist()
        pair_indices = (
            start + member
            for start, tile in pending
            for member in _take_pairs(
                tile, root_ids[start : start + len(tile)], pairs_per_group
            )
        )
        left, right = (
            np.fromiter(islice(pair_indices, 2 * _PAIRS_AT_ONCE), np.int64)
            .reshape(-1, 2)
            .T
        )
        is_linked = are_linked(left, right)
        roots = find_component_roots(
            member_roots[left[is_linked]], member_roots[right[is_linked]], len(roots)
        )[roots]
        if len(left) < _PAIRS_AT_ONCE:
            pairs_per_group *= 8
    return roots


def _take_pairs(
    candidates: list[int], groups: list[int], pairs_per_group: int
) -> Iterator[int]:
    """Pop up to `pairs_per_group` pairs per group from a tile's `candidates`, yielding both member indices in turn."""
    group_masks: dict[int, int] = defaultdict(int)
    for member, group in enumerate(groups):
        group_masks[group] |= 1 << member
    remaining_quota = dict.fromkeys(group_masks, pairs_per_group)
    for member, group in enumerate(groups):
        candidates[member] &= ~group_masks[group]
        while candidates[member] and remaining_quota[group]:
            other = candidates[member].bit_length() - 1
            candidates[member] ^= 1 << other
            remaining_quota[group] -= 1
            yield other
            yield member
