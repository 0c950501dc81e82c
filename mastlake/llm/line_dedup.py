"""Line-level deduplication of exact and near duplicates, such as menus, banners and footers.

Lines are normalised, and two distinct variants are linked if their edit similarity meets a threshold.
Candidates come from two searches. Pigeonhole buckets find all variants whose byte 4-gram SimHashes are
within a Hamming radius, which covers only the closest matches. MinHash LSH bands find the rest, with a
probability that increases with n-gram overlap. Each search first runs on hashes alone to find the few
variants that have a neighbour, and only their texts are shuffled. Pairs are never materialized.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from mastlake.llm.arrays import (
    bit_distance,
    byte_windows,
    split_into_blocks,
    splitmix64,
    start_offsets,
    flatten_lists,
)
from mastlake.llm.edit_distance import BatchTextComparator
from mastlake.llm.line_bands import compute_line_digests, find_shared_bands
from mastlake.llm.line_links import (
    CandidateGenerator,
    merge_linked_groups,
    not_met_before,
    within_radius,
)
from mastlake.llm.pigeonhole import (
    find_hot_buckets,
    assign_buckets,
    assign_slices,
    find_bucket_anchors,
    find_unanchored_members,
)
from mastlake.llm.selection import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    join_documents,
)
from mastlake.llm.texts import map_texts, null_to_empty
from mastlake.operators.graphs import connected_components
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.sources.scratch import materialize

RADIUS = 3
NUM_BANDS = 24
MIN_SIMILARITY = 0.8
SLICE_SIZE = 1024

_VARIANT_KEY_COLUMNS = ["fingerprint", "digest"]
_NGRAM_BYTES = 4
_NUM_LEADING_SLICES = 4
_BATCHES_PER_CHUNK = 2
# When sizing slices, a line's weight increases by one item per this many bytes.
_BYTES_PER_ITEM = 4096
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\v\f\r", b"000000000    ")
_PUNCTUATION = string.punctuation.encode()


def dedup_lines(
    documents: DataFrame,
    radius: int = RADIUS,
    min_similarity: float = MIN_SIMILARITY,
    slice_size: int = SLICE_SIZE,
    bands: int = NUM_BANDS,
) -> DataFrame:
    """Remove duplicate lines, returning doc_id, text, n_lines, n_removed and removed_lines (0-based) per row.

    Keeps the first occurrence in each connected component, ordered by id and then line number. Lines are
    split on `\\n`. Lines with only whitespace, digits and punctuation are always kept. Rows with the same
    id and text count as one document and get the same result. More `bands` improve recall but take longer.
    """
    documents = documents.select("doc_id", "text")
    fingerprints = map_texts(
        select_with_document_key(documents),
        _fingerprint_lines,
        "line_no array<int>, fingerprint array<long>, digest array<long>",
    )
    lines = materialize(
        fingerprints.select(
            *DOCUMENT_KEY_COLUMNS, inline(arrays_zip("line_no", *_VARIANT_KEY_COLUMNS))
        )
    )
    variants = materialize(
        lines.groupBy(_VARIANT_KEY_COLUMNS).agg(
            F.min(_line_position()).alias("first"), count("*").alias("occurrences")
        )
    )
    shared_bands = materialize(
        find_shared_bands(
            documents, _get_lines_with_words, variants.count(), bands, min_similarity
        )
    )
    simhash_candidates = materialize(
        _filter_with_neighbours(variants, radius, slice_size)
    )
    minhash_candidates = variants.join(
        broadcast_if_small(shared_bands.select("digest")), "digest", "left_semi"
    )
    candidates = _with_texts(
        simhash_candidates.unionByName(minhash_candidates), documents
    )
    simhash_components = _connect_by_radius(
        candidates, simhash_candidates, radius, min_similarity, slice_size
    )
    components = _connect_by_bands(
        candidates, shared_bands, simhash_components, min_similarity, slice_size
    )
    removals = materialize(
        lines.join(
            materialize_lookup(_with_first_occurrence(variants, components)),
            _VARIANT_KEY_COLUMNS,
        )
        .filter(_line_position() != col("first"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set("line_no")).alias("removed"))
    )
    return _remove_lines(documents, removals)


def normal_lines(text: bytes) -> list[bytes]:
    """Split into normalised lines: lowercase, drop ASCII punctuation, map digits to 0, collapse whitespace."""
    normalized = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NORMALIZATION_TABLE, _PUNCTUATION)
    )
    return [
        b" ".join(line.split()) if b"  " in line else line.strip()
        for line in normalized.split(b"\n")
    ]


def compute_line_simhashes(lines: list[bytes]) -> np.ndarray:
    """Compute the SimHash of each line's distinct 4-grams. Counting repeats would make all long lines look alike."""
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *map(_compute_block_simhashes, split_into_blocks(lines)),
        ]
    )


def _compute_block_simhashes(lines: list[bytes]) -> np.ndarray:
    ngrams, counts = byte_windows(
        [line.ljust(_NGRAM_BYTES) for line in lines], _NGRAM_BYTES
    )
    ngrams = ngrams.astype(np.uint32)
    starts = start_offsets(counts)
    for start, stop in pairwise([*starts.tolist(), len(ngrams)]):
        ngrams[start:stop].sort()
    is_first = np.empty(len(ngrams), bool)
    is_first[1:] = ngrams[1:] != ngrams[:-1]
    is_first[starts] = True
    distinct_indices = np.flatnonzero(is_first)
    hashes = splitmix64(ngrams[distinct_indices].astype(np.uint64))
    starts = np.searchsorted(distinct_indices, starts)
    majority = (
        _count_bits(hashes, starts) * 2 > np.diff(starts, append=len(hashes))[:, None]
    )
    return np.packbits(majority, bitorder="little").view("<i8")


def _count_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count set bits by position for each segment of hashes. One addition updates eight 8-bit counters (SWAR)."""
    chunk_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
    lanes = [
        np.add.reduceat(hashes >> bit & 0x0101010101010101, chunk_starts).view(np.uint8)
        for bit in range(8)
    ]
    chunk_counts = np.stack(lanes, axis=1).reshape(-1, 64)
    return np.add.reduceat(
        chunk_counts, np.searchsorted(chunk_starts, starts), dtype=np.int64
    )


def _has_words(line: bytes) -> bool:
    return bool(line.strip(b"0 "))


def _get_lines_with_words(text: bytes) -> list[bytes]:
    return list(filter(_has_words, normal_lines(text)))


def _fingerprint_lines(texts: list[bytes]) -> list[pa.ListArray]:
    line_numbers, lines, offsets = [], [], [0]
    for text in texts:
        for line_no, line in enumerate(normal_lines(text)):
            if _has_words(line):
                line_numbers.append(line_no)
                lines.append(line)
        offsets.append(len(lines))
    columns = (
        np.array(line_numbers, np.int32),
        compute_line_simhashes(lines),
        compute_line_digests(lines),
    )
    return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _pair_slices(sliced: DataFrame) -> DataFrame:
    """Replicate each row per `tile` (slice pair), pairing a bucket's leading slices with all of its other slices.

    Pairing all slices of a hot bucket would be quadratic in the number of variants of one line.
    """
    slice_id = col("slice")
    num_slices = col("slices")
    other_slices = sequence(
        lit(0),
        when(slice_id < _NUM_LEADING_SLICES, num_slices).otherwise(_NUM_LEADING_SLICES)
        - 1,
    )
    return (
        sliced.withColumn("other", explode(other_slices))
        .filter((slice_id != col("other")) | (num_slices == 1))
        .withColumn(
            "tile",
            xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other")),
        )
    )


def _has_unpaired_slices() -> Column:
    return col("slices") > _NUM_LEADING_SLICES + 1


def _probe_all_slices(
    probes: DataFrame, sliced: DataFrame, key_column: str, slice_size: int
) -> DataFrame:
    """Build tiles that pair `probes`, a materialized subset of `sliced`, with every slice of their bucket.

    Probes are split into slice-sized batches, and each batch (`party`) is paired with each slice (`host`).
    """
    probe_batches = assign_slices(
        probes.drop("slice").withColumnRenamed("slices", "hosts"),
        find_hot_buckets(probes, slice_size, col("weight")),
        key_column,
    )
    batch_counts = probe_batches.select(
        "bucket", col("slices").alias("parties")
    ).distinct()

    def assign_tiles(
        df: DataFrame, slice_column: str, other_column: str, other_count_column: str
    ) -> DataFrame:
        other_slice = explode(sequence(lit(0), col(other_count_column) - 1))
        replicated = df.withColumnRenamed("slice", slice_column).withColumn(
            other_column, other_slice
        )
        return replicated.select(
            xxhash64("bucket", "host", "party").alias("tile"),
            *sliced.drop("slice").columns
        )

    targets = sliced.join(materialize_lookup(batch_counts), "bucket")
    return assign_tiles(targets, "host", "party", "parties").union(
        assign_tiles(probe_batches, "party", "host", "hosts")
    )


def _members(tiled: DataFrame, member: Column | str) -> DataFrame:
    """Collect the `members` of each tile, dropping single-member tiles. A tile holds at most two slices."""
    tile_members = (
        tiled.repartition("tile")
        .groupBy("tile")
        .agg(collect_list(member).alias("members"))
    )
    return tile_members.select("members").filter(size("members") > 1)


def _filter_with_neighbours(
    variants: DataFrame, radius: int, slice_size: int
) -> DataFrame:
    """Keep variants with a neighbour within `radius`. Only those unmatched in the leading slices probe the rest."""

    def find_matches(tiled: DataFrame) -> DataFrame:
        return _members(tiled, "fingerprint").mapInArrow(
            partial(_find_near_fingerprints, radius), "fingerprint long"
        )

    fingerprint_counts = materialize(variants.groupBy("fingerprint").count())
    bucketed = assign_buckets(
        fingerprint_counts.select("fingerprint", lit(1).alias("weight")), radius
    )
    hot_buckets = find_hot_buckets(bucketed, slice_size)
    sliced = assign_slices(bucketed, hot_buckets, "fingerprint")
    collisions = fingerprint_counts.filter(col("count") > 1).select("fingerprint")
    matched = materialize(
        find_matches(_pair_slices(sliced)).union(collisions).distinct()
    )
    if not hot_buckets.filter(_has_unpaired_slices()).isEmpty():
        partially_paired = sliced.filter(_has_unpaired_slices())
        unmatched = materialize(
            partially_paired.join(
                broadcast_if_small(matched), "fingerprint", "left_anti"
            )
        )
        probe_matches = find_matches(
            _probe_all_slices(unmatched, partially_paired, "fingerprint", slice_size)
        )
        matched = matched.union(materialize(probe_matches.distinct()))
    return variants.join(broadcast_if_small(matched), "fingerprint", "left_semi")


def _find_near_fingerprints(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort tiles by descending size so that those with pairs left at a given step form a prefix.
        values, sizes = flatten_lists(
            batch["members"].take(np.argsort(-flatten_lists(batch["members"])[1]))
        )
        tile_ids = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        has_neighbour = np.zeros(len(values), bool)
        for step in range(1, sizes.max(initial=0)):
            end = ends[np.count_nonzero(sizes > step) - 1]
            hits = np.flatnonzero(
                bit_distance(values[: end - step], values[step:end]) <= radius
            )
            hits = hits[
                (tile_ids[hits] == tile_ids[hits + step])
                & (values[hits] != values[hits + step])
            ]
            has_neighbour[hits] = has_neighbour[hits + step] = True
        yield pa.record_batch([np.unique(values[has_neighbour])], names=["fingerprint"])


def _line_position() -> Column:
    return struct(
        col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY_COLUMNS, "line_no"
    )


def _variant_id() -> Column:
    return concat_ws(":", *map(F.hex, _VARIANT_KEY_COLUMNS))


def _with_texts(variants: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each distinct variant with the text of its first occurrence as `line`."""
    variants_by_document = materialize(
        variants.select("first.*", *_VARIANT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(struct("line_no", *_VARIANT_KEY_COLUMNS)).alias("forms"))
    )
    # Explode a one-element array so the text is split once, rather than once per extracted line.
    document_lines = join_documents(documents, variants_by_document, "inner").select(
        "forms", explode(array(split("text", "\n"))).alias("lines")
    )
    variants_with_text = transform(
        "forms",
        lambda variant: variant.withField("line", get("lines", variant["line_no"])),
    )
    return materialize(
        document_lines.select(inline(variants_with_text)).select(
            *_VARIANT_KEY_COLUMNS, col("line").cast("binary")
        )
    )


def _connect_by_radius(
    candidates: DataFrame,
    near: DataFrame,
    radius: int,
    min_similarity: float,
    slice_size: int,
) -> DataFrame:
    """Return (node, component) for similar variants whose fingerprints are within `radius`."""
    simhash_candidates = materialize(
        candidates.join(broadcast_if_small(near), _VARIANT_KEY_COLUMNS, "left_semi")
    )
    bucketed = assign_buckets(simhash_candidates, radius).withColumns(
        {"clue": col("fingerprint"), "group": _variant_id()}
    )
    return _connect_within_buckets(
        bucketed, partial(within_radius, radius), min_similarity, slice_size
    )


def _connect_by_bands(
    candidates: DataFrame,
    shared_bands: DataFrame,
    known_components: DataFrame,
    min_similarity: float,
    slice_size: int,
) -> DataFrame:
    """Extend `known_components` with similar variants, comparing each pair only in its first shared band."""
    unresolved = _find_unresolved_buckets(shared_bands, candidates, known_components)
    bucketed = (
        candidates.join(broadcast_if_small(unresolved), _VARIANT_KEY_COLUMNS)
        .withColumn("bucket", explode("buckets"))
        .withColumn(
            "clue",
            F.filter("buckets", lambda other_bucket: other_bucket < col("bucket")),
        )
        .drop("buckets")
    )
    return _connect_within_buckets(
        bucketed, not_met_before, min_similarity, slice_size, known_components
    )


def _find_unresolved_buckets(
    shared_bands: DataFrame, variants: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Materialize variants that share bands with another known component (`group`), with those bands as `buckets`.

    Bands that contain exactly the same variants are deduplicated.
    """
    members = materialize(
        variants.join(broadcast_if_small(shared_bands), "digest")
        .join(
            broadcast_if_small(known_components), _variant_id() == col("node"), "left"
        )
        .select(
            *_VARIANT_KEY_COLUMNS,
            coalesce("component", _variant_id()).alias("group"),
            "buckets"
        )
    ).select(*_VARIANT_KEY_COLUMNS, "group", explode("buckets").alias("bucket"))
    group_hash = xxhash64("group")
    unresolved = (
        members.groupBy("bucket")
        .agg(
            bit_xor("digest").alias("content"),
            (F.min(group_hash) != F.max(group_hash)).alias("is_mixed"),
        )
        .filter("is_mixed")
        .groupBy("content")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        members.join(materialize_lookup(unresolved), "bucket", "left_semi")
        .groupBy(*_VARIANT_KEY_COLUMNS, "group")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _connect_within_buckets(
    bucketed: DataFrame,
    generate_candidates: CandidateGenerator,
    min_similarity: float,
    slice_size: int,
    known_components: DataFrame | None = None,
) -> DataFrame:
    """Return (node, component) for all variants linked within a bucket or by `known_components`.

    Comparing against a bucket's leading slices connects most variants of a line, so they need no further
    comparison with each other. Only variants outside the bucket's largest component probe every slice.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in batched(
            (batch["members"] for batch in batches), _BATCHES_PER_CHUNK
        ):
            yield _find_spanning_edges(
                pa.concat_arrays(tiles), generate_candidates, min_similarity
            )

    def find_edges(tiled: DataFrame) -> DataFrame:
        tiles = _members(tiled, struct("node", "group", "clue", "line"))
        return tiles.mapInArrow(verify_candidates, "source string, target string")

    weight = 1 + length("line") / _BYTES_PER_ITEM
    bucketed = bucketed.withColumns({"node": _variant_id(), "weight": weight})
    hot_buckets = find_hot_buckets(bucketed, slice_size, col("weight"))
    sliced = assign_slices(bucketed, hot_buckets, "node")
    edges = find_edges(_pair_slices(sliced))
    components = connected_components(
        edges if known_components is None else edges.union(known_components)
    )
    if hot_buckets.filter(_has_unpaired_slices()).isEmpty():
        return components
    partially_paired = sliced.filter(_has_unpaired_slices())
    unanchored = find_unanchored_members(
        partially_paired, find_bucket_anchors(partially_paired, components), components
    )
    return connected_components(
        find_edges(
            _probe_all_slices(unanchored, partially_paired, "node", slice_size)
        ).union(components)
    )


def _find_spanning_edges(
    tiles: pa.ListArray, generate_candidates: CandidateGenerator, min_similarity: float
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over groups that have similar candidates in the same tile."""
    members = tiles.flatten()
    bounds = [0, *np.cumsum(tiles.value_lengths().to_numpy()).tolist()]
    nodes, groups = (
        members.field(name).dictionary_encode() for name in ("node", "group")
    )
    _, first_indices, variant_indices = np.unique(
        nodes.indices.to_numpy(), return_index=True, return_inverse=True
    )
    lines = members.field("line").take(first_indices).to_numpy(zero_copy_only=False)
    comparator = BatchTextComparator(
        [normal_lines(line)[0].decode() for line in lines], min_similarity
    )
    roots = merge_linked_groups(
        groups.indices.to_numpy(),
        bounds,
        generate_candidates(members.field("clue"), bounds),
        lambda left, right: comparator.are_similar(
            variant_indices[left], variant_indices[right]
        ),
    )
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    group_ids = groups.dictionary
    return pa.record_batch(
        [group_ids.take(roots[merged]), group_ids.take(merged)],
        names=["source", "target"],
    )


def _with_first_occurrence(variants: DataFrame, components: DataFrame) -> DataFrame:
    """Return variants that have exact or near duplicates, each with the `first` occurrence in its component."""
    duplicates = materialize(
        variants.join(
            broadcast_if_small(components), _variant_id() == col("node"), "left"
        )
        .filter((col("occurrences") > 1) | col("component").isNotNull())
        .select(
            *_VARIANT_KEY_COLUMNS,
            "first",
            coalesce("component", _variant_id()).alias("component")
        )
    )
    first_occurrences = duplicates.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return (
        duplicates.drop("first")
        .join(materialize_lookup(first_occurrences), "component")
        .drop("component")
    )


def _remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    document_lines = join_documents(documents, removals, "left").select(
        documents["doc_id"],
        coalesce("removed", array()).alias("removed"),
        explode(array(split(null_to_empty(), "\n"))).alias("lines"),
    )
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return document_lines.select(
        "doc_id",
        array_join(
            transform(kept_line_numbers, lambda line_no: get("lines", line_no)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        col("removed").alias("removed_lines"),
    )
