"""Document fingerprinting with Order MinHash (Marçais et al., Bioinformatics 2019).

A text's k-mers (substrings of k code points) are numbered by occurrence so that repeats count. Each
signature entry selects the few smallest k-mers under its own hash function and hashes them in text
order. Two texts match on an entry only if they share those k-mers in the same order, so similarity
tracks edit distance: it drops when passages are reordered, which plain MinHash cannot detect.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from mastlake.llm.arrays import splitmix64
from mastlake.llm.texts import map_texts

KMER_LENGTH = 8
TUPLE_SIZE = 2
SIGNATURE_LENGTH = 64

_KMER_BATCH_SIZE = 2048
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_RANK = 0xFFFFFFFF


def fingerprint_documents(
    documents: DataFrame,
    kmer_length: int = KMER_LENGTH,
    tuple_size: int = TUPLE_SIZE,
    entries: int = SIGNATURE_LENGTH,
    passthrough_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return doc_id, `passthrough_columns` and the text's `signature` per row, in one pass without a shuffle.

    A text shorter than a k-mer, even an empty one, counts as a single k-mer. Equal texts get equal signatures.
    """

    def compute_signatures(texts: list[bytes]) -> list[list[np.ndarray]]:
        return [
            [
                compute_signature(
                    text.decode(errors="replace"), kmer_length, tuple_size, entries
                )
                for text in texts
            ]
        ]

    return map_texts(
        documents.select("doc_id", *passthrough_columns, "text"),
        compute_signatures,
        "signature array<int>",
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of entries that match between two signatures, from 0 to 1."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return size(matches) / size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as eight lowercase hex digits per entry."""
    digits = transform(
        signature, lambda entry: F.right(lpad(F.hex(entry), 16, "0"), lit(8))
    )
    return lower(array_join(digits, ""))


def compute_signature(
    text: str,
    kmer_length: int = KMER_LENGTH,
    tuple_size: int = TUPLE_SIZE,
    entries: int = SIGNATURE_LENGTH,
) -> np.ndarray:
    """Compute the Order MinHash signature of a text."""
    kmers = hash_kmers(text, kmer_length)
    occurrence_hashes = (splitmix64(kmers + occurrence_numbers(kmers)) >> 32).astype(
        np.uint32
    )
    seeds = splitmix64(np.arange(entries, dtype=np.uint64))
    selected_indices = bottom_k_indices(
        occurrence_hashes, seeds.astype(np.uint32) | 1, tuple_size
    )
    tuple_hashes = seeds
    for indices in np.sort(selected_indices).T:
        tuple_hashes = splitmix64(tuple_hashes ^ kmers[indices])
    return tuple_hashes.astype(np.int32)


def hash_kmers(text: str, length: int) -> np.ndarray:
    """Return a 64-bit hash of each substring of `length` code points, or of the whole text if it is shorter."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    length = min(length, len(code_points))
    hashes = np.ones(len(code_points) - length + 1, np.uint64)
    for offset in range(length):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    return splitmix64(hashes)


def occurrence_numbers(hashes: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each hash."""
    # Pack each hash's index into its low bits so the default sort can replace a slower stable sort.
    indices = np.arange(len(hashes), dtype=np.uint64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sorted_keys = np.sort(hashes & ~index_mask | indices)
    run_starts = indices.copy()
    run_starts[1:] *= (sorted_keys[1:] ^ sorted_keys[:-1]) > index_mask
    occurrences = np.empty_like(indices)
    occurrences[(sorted_keys & index_mask).view(np.int64)] = (
        indices - np.maximum.accumulate(run_starts)
    )
    return occurrences


def bottom_k_indices(values: np.ndarray, multipliers: np.ndarray, k: int) -> np.ndarray:
    """For each multiplier, return the indices of the `k` values with the smallest products."""
    batch_indices = [
        start
        + _take_smallest(
            multipliers[:, None] * values[start : start + _KMER_BATCH_SIZE], k
        )
        for start in range(0, len(values), _KMER_BATCH_SIZE)
    ]
    if len(batch_indices) == 1:
        return batch_indices[0]
    candidates = np.hstack(batch_indices)
    return np.take_along_axis(
        candidates, _take_smallest(multipliers[:, None] * values[candidates], k), 1
    )


def _take_smallest(ranks: np.ndarray, k: int) -> np.ndarray:
    rows = np.arange(len(ranks))
    indices = np.empty((len(ranks), min(k, ranks.shape[1])), np.int64)
    for column in indices.T:
        column[:] = ranks.argmin(axis=1)
        ranks[rows, column] = _MAX_RANK
    return indices
