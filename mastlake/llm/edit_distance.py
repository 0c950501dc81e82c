"""Text similarity checks based on a Levenshtein distance threshold."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mastlake.llm.arrays import concat_ranges, start_offsets

# Above this length the full DP matrix is expensive enough that checking for a small distance first is worthwhile.
_LONG = 2000
# Fixed overhead of one vectorized DP column, regardless of batch size, relative to one column for a single pair.
_ARRAY_COLUMN_COST = 40
_SEGMENT_LENGTH = 8
_WORD_BATCH_SIZE = 4096
_COLUMN_BATCH_SIZE = 32
# The top bit of each 64-bit word is reserved for the carry.
_WORD_BITS = 63
_WORD_MASK = np.uint64(2**_WORD_BITS - 1)


class BatchTextComparator:
    """Vectorized equivalent of `are_similar` for comparing many pairs from one list of texts."""

    def __init__(self, texts: list[str], min_similarity: float):
        self._texts = texts
        self._min_similarity = min_similarity
        self._lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        padding = "\0" * (self._lengths.max(initial=0) + 64 + _COLUMN_BATCH_SIZE)
        code_points = np.frombuffer(
            "".join([padding, *texts, padding]).encode("utf-32-le"), "<u4"
        )
        self._codes = code_points.astype(
            np.min_scalar_type(code_points.max()), copy=False
        )
        self._starts = start_offsets(self._lengths) + len(padding)
        lengths, inverse = np.unique(self._lengths, return_inverse=True)
        self._allowed = np.array(
            [_max_edit_distance(length, min_similarity) for length in lengths.tolist()],
            int,
        )[inverse]

    def are_similar(self, indices_a: np.ndarray, indices_b: np.ndarray) -> np.ndarray:
        """Return whether each text in `indices_a` is similar to the corresponding text in `indices_b`."""
        left_ids = np.where(
            self._lengths[indices_a] >= self._lengths[indices_b], indices_a, indices_b
        )
        right_ids = indices_a + indices_b - left_ids
        is_similar = (
            self._lengths[left_ids] - self._lengths[right_ids]
            <= self._allowed[left_ids]
        )
        is_pending = is_similar.copy()
        for pair in np.flatnonzero(is_pending & (self._lengths[left_ids] > _LONG)):
            left, right = _strip_common_affixes(
                self._texts[left_ids[pair]], self._texts[right_ids[pair]]
            )
            is_pending[pair] = not _is_within_edits_greedy(
                left, right, int(self._allowed[left_ids[pair]])
            )
        sorted_pairs = np.flatnonzero(is_pending)[
            np.argsort(-self._lengths[right_ids[is_pending]])
        ]
        num_unbatched = _count_unbatched_pairs(self._lengths[right_ids[sorted_pairs]])
        for pair in sorted_pairs[:num_unbatched]:
            is_similar[pair] = are_similar(
                self._texts[left_ids[pair]],
                self._texts[right_ids[pair]],
                self._min_similarity,
            )
        batched_pairs = sorted_pairs[num_unbatched:]
        batch_ids = (
            np.cumsum(self._allowed[left_ids[batched_pairs]] // _WORD_BITS + 1)
            // _WORD_BATCH_SIZE
        )
        for batch in np.split(batched_pairs, np.flatnonzero(np.diff(batch_ids)) + 1):
            is_similar[batch] = self._within_band(left_ids[batch], right_ids[batch])
        return is_similar

    def _within_band(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check each pair against its edit limit using a banded version of Myers' bit-vector algorithm.

        Each left text must be at least as long as its right text. Distances never decrease along the
        diagonal ending in the final DP cell, so a pair is dropped as soon as that diagonal determines
        the result. Characters the band covers outside the left text do not affect the distance.
        """
        max_edits = self._allowed[left_ids]
        num_columns = self._lengths[right_ids]
        edits = self._lengths[left_ids] - num_columns
        upper_width = (max_edits - edits) // 2
        num_words = (edits + 2 * upper_width) // _WORD_BITS + 1
        pair_ids = np.repeat(np.arange(len(left_ids)), num_words)
        diagonal = (
            concat_ranges(np.zeros_like(num_words), num_words) * _WORD_BITS
            - upper_width[pair_ids]
        )
        target_bit = edits[pair_ids] - diagonal
        vn = (1 << np.clip(-diagonal, 0, _WORD_BITS).astype(np.uint64)) - 1
        vp = vn ^ _WORD_MASK
        for offset in range(0, num_columns.max(initial=0), _COLUMN_BATCH_SIZE):
            is_pending = (
                (edits <= max_edits) & (edits + num_columns - offset > max_edits)
            )[pair_ids]
            if not is_pending.any():
                break
            pair_ids = pair_ids[is_pending]
            diagonal = diagonal[is_pending]
            target_bit = target_bit[is_pending]
            match_masks = self._equal_bits(
                self._starts[left_ids[pair_ids]] + diagonal + offset,
                self._starts[right_ids[pair_ids]] + offset,
            )
            d0_masks, vp, vn = _advance_bands(
                match_masks,
                vp[is_pending],
                vn[is_pending],
                pair_ids[1:] == pair_ids[:-1],
            )
            target_words = np.flatnonzero((target_bit >= 0) & (target_bit < _WORD_BITS))
            costs = (
                d0_masks[:, target_words]
                & 1 << target_bit[target_words].astype(np.uint64)
                == 0
            )
            in_bounds = (
                np.arange(offset, offset + _COLUMN_BATCH_SIZE)[:, None]
                < num_columns[pair_ids[target_words]]
            )
            edits[pair_ids[target_words]] += (costs & in_bounds).sum(axis=0)
        return edits <= max_edits

    def _equal_bits(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per column and word marking the diagonals where the characters match."""
        left = sliding_window_view(self._codes, _COLUMN_BATCH_SIZE + 64)[
            left_starts
        ].T.copy()
        right = sliding_window_view(self._codes, _COLUMN_BATCH_SIZE)[
            right_starts
        ].T.copy()
        mask_bytes = np.zeros((8, *right.shape), np.uint8)
        for bit in reversed(range(_WORD_BITS)):
            mask_byte = mask_bytes[bit // 8]
            mask_byte += mask_byte
            mask_byte += (left[bit : bit + _COLUMN_BATCH_SIZE] == right).view(np.uint8)
        return np.stack(mask_bytes, axis=-1).view("<u8")[..., 0]


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether the normalized similarity, 1 - edit distance / longer length, is at least `min_similarity`."""
    max_edits = _max_edit_distance(max(len(left), len(right)), min_similarity)
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    stripped_length = max(len(left), len(right))
    if _is_within_edits_greedy(left, right, max_edits):
        return True
    if stripped_length > _LONG and _is_within_edits_diagonal(
        left, right, min(max_edits, math.isqrt(stripped_length))
    ):
        return True
    return edit_distance(left, right) <= max_edits


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-vector algorithm.

    Each bit vector is one integer spanning a whole DP column. `vp`/`vn` and `hp`/`hn` mark the
    positive/negative vertical and horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    if not left:
        return len(right)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vp, vn = column_mask, 0
    for char in right:
        match_or_vn = char_masks.get(char, 0) | vn
        d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return len(right) + vp.bit_count() - vn.bit_count()


def _max_edit_distance(max_length: int, min_similarity: float) -> int:
    return min(math.floor(round((1 - min_similarity) * max_length, 6)), max_length)


def _count_unbatched_pairs(num_columns: np.ndarray) -> int:
    """Count the leading pairs that are cheaper to compare individually. `num_columns` must be sorted descending."""
    unbatched_costs = np.r_[0, np.cumsum(num_columns * (1 + num_columns / _LONG))]
    return int(np.argmin(unbatched_costs + _ARRAY_COLUMN_COST * np.r_[num_columns, 0]))


def _advance_bands(
    match_masks: np.ndarray, vp: np.ndarray, vn: np.ndarray, has_next_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance the bands through the columns of `match_masks`.

    `has_next_word` marks the words whose band continues into the next word. Returns the zero
    diagonal delta masks for each column, and the final positive and negative vertical deltas.
    """
    d0_masks = np.empty_like(match_masks)
    has_next_word = has_next_word.astype(np.uint64)
    for match_mask, d0 in zip(match_masks, d0_masks):
        total = (match_mask & vp) + vp
        while np.count_nonzero(carries := total[:-1] >> _WORD_BITS & has_next_word):
            total &= _WORD_MASK
            total[1:] += carries
        np.bitwise_and(total ^ vp | match_mask | vn, _WORD_MASK, out=d0)
        hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
        d0_shifted[:-1] |= (d0[1:] & has_next_word) << _WORD_BITS - 1
        vp = d0 & vp | ~(d0_shifted | hp)
        vn = d0_shifted & hp
    return d0_masks, vp, vn


def _is_within_edits_greedy(left: str, right: str, max_edits: int) -> bool:
    """Match segments of `left` to `right` greedily and in order, then check that `max_edits` covers the gaps."""
    left_end = right_end = 0
    for start in range(0, len(left) - _SEGMENT_LENGTH + 1, _SEGMENT_LENGTH):
        gap = start - left_end
        if gap > max_edits:
            return False
        match_start = right.find(
            left[start : start + _SEGMENT_LENGTH],
            right_end,
            right_end + 4 * (gap + _SEGMENT_LENGTH),
        )
        if match_start >= 0:
            max_edits -= max(gap, match_start - right_end)
            left_end = start + _SEGMENT_LENGTH
            right_end = match_start + _SEGMENT_LENGTH
    return max(len(left) - left_end, len(right) - right_end) <= max_edits


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in ("beginning", "end"):
        left_codes, right_codes = (
            np.frombuffer(text[: min(len(left), len(right))].encode("utf-32-le"), "<u4")
            for text in (left, right)
        )
        prefix_length = int(np.append(left_codes != right_codes, True).argmax())
        left, right = left[prefix_length:][::-1], right[prefix_length:][::-1]
    return left, right


def _is_within_edits_diagonal(left: str, right: str, max_edits: int) -> bool:
    """Check the edit limit by extending only the diagonals reachable within `max_edits`; fast even for long texts."""
    furthest_rows = {0: -1}
    for edits in range(max_edits + 1):
        prev_rows, furthest_rows = furthest_rows, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            row = max(
                prev_rows.get(diagonal - 1, -1),
                prev_rows.get(diagonal, -2) + 1,
                prev_rows.get(diagonal + 1, -2) + 1,
            )
            end = min(len(left), len(right) - diagonal)
            while row < end and left[row] == right[row + diagonal]:
                row += 1
            furthest_rows[diagonal] = min(row, end)
        if furthest_rows.get(len(right) - len(left)) == len(left):
            return True
    return False
