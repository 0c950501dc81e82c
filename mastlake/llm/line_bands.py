"""MinHash LSH bucket keys for finding candidate near-duplicate lines.

Each band key combines several MinHashes of a line's byte n-grams. Short lines use short n-grams so that
some are unaffected by an edit. Long lines use longer ones because they all contain the common short n-grams.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set
from xxhash import xxh3_64_intdigest

from mastlake.llm.arrays import (
    byte_windows,
    split_into_blocks,
    splitmix64,
    start_offsets,
    flatten_lists,
)
from mastlake.llm.texts import scan_texts

# Minimum line length in characters -> (n-gram size in bytes, MinHashes per band).
_BAND_PARAMS_BY_LENGTH = {0: (2, 3), 12: (3, 3), 32: (5, 4), 96: (8, 4)}
_LINES_PER_SHARD = 4096
_MIN_SHARDS = 1000
_KEY_BATCH_SIZE = 1 << 19
_HOT_BUCKET_THRESHOLD = 16
# A bucket ID is a key's shard bits plus its next 32 bits. Collisions only add false-positive candidates.
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("digest", "<i8")])


def compute_line_digests(lines: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each line."""
    return np.fromiter(map(xxh3_64_intdigest, lines), np.uint64).view(np.int64)


def compute_line_bands(
    lines: list[bytes], num_bands: int, min_similarity: float
) -> pa.ListArray:
    """Return each line's keys: `num_bands` for its length tier and for each tier a longer, similar line could be in."""
    lengths = np.array([len(line.decode()) for line in lines], np.int64)
    indices_by_tier, keys_by_tier = [], []
    for min_length, next_min_length in pairwise([*_BAND_PARAMS_BY_LENGTH, np.inf]):
        tier_indices = np.flatnonzero(
            (lengths >= int(min_length * min_similarity)) & (lengths < next_min_length)
        )
        indices_by_tier.append(np.repeat(tier_indices, num_bands))
        keys_by_tier.append(
            _compute_band_keys(
                [lines[i] for i in tier_indices],
                num_bands,
                *_BAND_PARAMS_BY_LENGTH[min_length]
            ).ravel()
        )
    line_indices = np.concatenate(indices_by_tier)
    offsets = np.r_[0, np.cumsum(np.bincount(line_indices, minlength=len(lines)))]
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(keys_by_tier)[np.argsort(line_indices, kind="stable")]
    )


def find_shared_bands(
    documents_df: DataFrame,
    extract_lines: Callable[[bytes], list[bytes]],
    line_count: int,
    num_bands: int,
    min_similarity: float,
) -> DataFrame:
    """Return the `digest` of each line that shares bands with a different line, with those bands as `buckets`.

    Keys are packed with their line digests and shuffled once. Only shared keys are expanded into rows.
    """
    shard_bits = max(line_count // _LINES_PER_SHARD, _MIN_SHARDS).bit_length()

    def pack_band_keys(chunks: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
        buckets, digests = [], []
        for texts in chunks:
            lines = list(
                dict.fromkeys(line for text in texts for line in extract_lines(text))
            )
            keys, counts = flatten_lists(
                compute_line_bands(lines, num_bands, min_similarity)
            )
            buckets.append(keys.view(np.uint64) >> 32 - shard_bits)
            digests.append(np.repeat(compute_line_digests(lines), counts))
            if sum(map(len, buckets)) >= _KEY_BATCH_SIZE:
                yield _pack_entries_by_shard(
                    np.concatenate(buckets), np.concatenate(digests)
                )
                buckets, digests = [], []
        if any(map(len, buckets)):
            yield _pack_entries_by_shard(
                np.concatenate(buckets), np.concatenate(digests)
            )

    def unpack_shared_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed_entries in zip(
                batch["shard"].to_pylist(), batch["packs"]
            ):
                yield _find_shared_entries(
                    shard, np.frombuffer(b"".join(packed_entries.as_py()), _ENTRY_DTYPE)
                )

    packed_df = scan_texts(
        documents_df, pack_band_keys, "place long, shard long, entries binary"
    )
    grouped_df = (
        packed_df.repartition("place")
        .groupBy("place", "shard")
        .agg(collect_list("entries").alias("packs"))
    )
    members_df = grouped_df.mapInArrow(
        unpack_shared_entries, "digest long, bucket long"
    )
    return (
        members_df.repartition("digest")
        .groupBy("digest")
        .agg(collect_set("bucket").alias("buckets"))
    )


def _pack_entries_by_shard(buckets: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
    """Serialize entries by shard, with `place` as the shuffle partition key.

    A bucket that is hot in this batch sends one representative to its shard and all of its entries to
    a separate partition key. This avoids skew from sending every variant of a common line to one task,
    while still grouping each variant with a different one.
    """
    order = np.argsort(buckets)
    buckets = buckets[order].view(np.int64)
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["key"], entries["digest"] = buckets & 0xFFFFFFFF, digests[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    sizes = np.diff(starts, append=len(buckets))
    packed_rows = []
    send_to_shard = np.ones(len(buckets), bool)
    for start, size in zip(
        starts[sizes > _HOT_BUCKET_THRESHOLD], sizes[sizes > _HOT_BUCKET_THRESHOLD]
    ):
        hot_entries = entries[start : start + size]
        packed_rows.append(
            (
                -1 << 63 | hot_entries["digest"].sum() ^ buckets[start],
                buckets[start] >> 32,
                hot_entries.tobytes(),
            )
        )
        send_to_shard[start + 1 : start + size] = False
    shards = buckets[send_to_shard] >> 32
    entries = entries.compress(send_to_shard)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
    ):
        packed_rows.append(
            (shards[start], shards[start], entries[start:stop].tobytes())
        )
    return pa.record_batch(
        list(map(pa.array, zip(*packed_rows))), names=["place", "shard", "entries"]
    )


def _find_shared_entries(shard: int, entries: np.ndarray) -> pa.RecordBatch:
    """Return (digest, bucket) for entries whose key has more than one distinct digest."""
    order = (
        np.sort(entries["key"].astype(np.int64) << 32 | np.arange(len(entries)))
        & 0xFFFFFFFF
    )
    keys = entries["key"].astype(np.int64)[order]
    digests = entries["digest"].copy()[order]
    is_same_key = keys[1:] == keys[:-1]
    group_ids = np.r_[0, np.cumsum(~is_same_key)]
    is_shared = np.zeros(len(group_ids), bool)
    is_shared[group_ids[1:][is_same_key & (digests[1:] != digests[:-1])]] = True
    shared_indices = np.flatnonzero(is_shared[group_ids])
    return pa.record_batch(
        [digests[shared_indices], shard << 32 | keys[shared_indices]],
        names=["digest", "bucket"],
    )


def _compute_band_keys(
    lines: list[bytes], num_bands: int, ngram_size: int, hashes_per_band: int
) -> np.ndarray:
    # Multiplying well-mixed hashes by an odd number permutes them, giving each MinHash its own ordering.
    multipliers = (
        splitmix64(np.arange(num_bands * hashes_per_band, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signature_blocks = [
        _compute_minhashes(block, ngram_size, multipliers)
        for block in split_into_blocks(lines)
    ]
    signatures = np.hstack(
        [np.empty((len(multipliers), 0), np.uint32), *signature_blocks]
    )
    keys = np.arange(num_bands, dtype=np.uint64)[:, None] << 40 | ngram_size << 32
    for i in range(hashes_per_band):
        keys = splitmix64(keys ^ signatures[i::hashes_per_band])
    return keys.view(np.int64).T


def _compute_minhashes(
    lines: list[bytes], ngram_size: int, multipliers: np.ndarray
) -> np.ndarray:
    ngrams, counts = byte_windows(
        [(b" %b " % line).ljust(ngram_size) for line in lines], ngram_size
    )
    hashes = splitmix64(ngrams).astype(np.uint32)
    starts = start_offsets(counts)
    signatures = np.empty((len(multipliers), len(lines)), np.uint32)
    permuted_hashes = np.empty_like(hashes)
    for multiplier, row in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted_hashes), starts, out=row
        )
    return signatures
