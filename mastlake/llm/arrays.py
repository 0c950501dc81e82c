"""Small NumPy building blocks that several operators use inside their tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed, one-to-one 64-bit hash of unsigned integers: one step of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers `start, start + 1, ...`, `size` of them, for each start and size in turn."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def split_into_blocks(pieces: list[bytes]) -> list[list[bytes]]:
    """The pieces in runs so short that arrays with a number for each of their bytes stay in the processor's cache."""
    block = (
        start_offsets(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        // _BLOCK_BYTES
    )
    firsts = np.flatnonzero(np.diff(block, prepend=-1))
    return [pieces[start:stop] for start, stop in pairwise([*firsts, len(pieces)])]


def byte_windows(pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `width` bytes, at most 8, as a little-endian integer, and how many each piece has."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = np.maximum(lengths - width + 1, 0)
    at_every_byte = np.ndarray(
        lengths.sum(), "<u8", b"".join([*pieces, bytes(8)]), strides=(1,)
    )
    within_piece = np.ones(len(at_every_byte), bool)
    within_piece[concat_ranges(start_offsets(lengths) + counts, lengths - counts)] = (
        False
    )
    return (at_every_byte & np.uint64(256**width - 1))[within_piece], counts


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and the size of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def bit_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of differing bits of 64-bit integers, signed or not."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def logistic(logits: np.ndarray) -> np.ndarray:
    """The probability that belongs to log odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
