"""Near-duplicate document detection using SimHash and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Every query would
traverse most of a single global tree, so fingerprints are sharded by pigeonhole bucket and each one
queries only the trees in its own buckets. Tasks emit spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)
from xxhash import xxh64_intdigest

from mastlake.llm.arrays import flatten_lists
from mastlake.llm.bk_trees import BKForest, build_trees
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
    filter_kept_documents,
)
from mastlake.llm.texts import map_texts
from mastlake.operators.graphs import connected_components, find_component_roots
from mastlake.operators.joins import (
    broadcast_if_small,
    materialize_lookup,
    estimate_size_bytes,
)
from mastlake.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4
TREE_SIZE = 1024
# Broadcast the trees if their total materialized size is within this limit; otherwise use a shuffle join.
BROADCAST_TREE_BYTES = 1 << 20

_SEED = 42
_TREE_BATCH_SIZE = 128
_TREE_BYTES_PER_TASK = 32 << 20
# Number of trees that every member of a hot bucket queries, and the factor it grows by on each later pass.
_NUM_LEADING_TREES = 2
_REACH_GROWTH = 32


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed long: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, text_hash, fingerprint, component_id and kept per row.

    Fingerprints are linked if they differ in at most `radius` bits, including those of texts with no words.
    `component_id` is the smallest doc_id in the connected component, and one row with that id is kept.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts]]

    fingerprinted = materialize(
        map_texts(
            select_with_document_key(documents),
            compute_fingerprints,
            "fingerprint long",
        )
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    linked = group_fingerprints(distinct.select("fingerprint"), radius, tree_size)
    grouped = distinct.join(
        broadcast_if_small(linked),
        col("fingerprint").cast("string") == col("node"),
        "left",
    ).withColumn("component", coalesce(col("component").cast("long"), "fingerprint"))
    min_ids = (
        grouped.filter(col("node").isNotNull())
        .groupBy("component")
        .agg(F.min("first_id").alias("id"))
    )
    components = grouped.join(materialize_lookup(min_ids), "component", "left").select(
        "fingerprint", "component", coalesce("id", "first_id").alias("component_id")
    )
    dedup_window = Window.partitionBy("component", "doc_id").orderBy("text_hash")
    is_kept = col("doc_id").eqNullSafe(col("component_id")) & (
        row_number().over(dedup_window) == 1
    )
    return fingerprinted.join(materialize_lookup(components), "fingerprint").select(
        *DOCUMENT_KEY_COLUMNS, "fingerprint", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row that `find_near_duplicates` selects for each component, preserving all columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, radius)
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def group_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return (node, component) as strings for distinct fingerprints that have a neighbour within `radius`.

    Near duplicates of one text create a hot bucket with many trees, and querying them all for each member
    would be quadratic. A fingerprint first queries its own tree and the bucket's leading trees, which connects
    most duplicates. Only those outside the bucket's largest component query more trees, until they join it or
    exhaust the bucket. The result is exact: any edge still needed has an endpoint that never joined it.
    """
    trees = _build_sharded_trees(fingerprints, radius, tree_size)
    num_partitions = max(
        trees.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(trees) // _TREE_BYTES_PER_TASK,
    )

    def find_edges(queries: DataFrame) -> DataFrame:
        probes = queries.join(
            broadcast_if_small(trees.drop("slices"), BROADCAST_TREE_BYTES),
            ["bucket", "slice"],
        )
        # Repartition explicitly: probes are small but CPU-heavy, and skewed towards a bucket's leading trees.
        repartitioned = probes.repartition(
            num_partitions, "bucket", "slice", xxhash64("queries")
        )
        return repartitioned.mapInArrow(
            partial(_search_trees, radius), "source string, target string"
        )

    initial_slices = array_union(
        sequence(lit(0), least("slice", lit(_NUM_LEADING_TREES - 1))), array("slice")
    )
    components = connected_components(find_edges(_asking(trees, initial_slices)))
    hot_bucket_trees = trees.filter(col("slices") > _NUM_LEADING_TREES + 1)
    if hot_bucket_trees.isEmpty():
        return components

    members = hot_bucket_trees.select(
        "bucket", "slices", explode(col("nodes").cast("array<string>")).alias("node")
    )
    anchors = find_bucket_anchors(members, components)
    num_probed = _NUM_LEADING_TREES
    while not (
        members := find_unanchored_members(
            members.filter(col("slices") > num_probed), anchors, components
        )
    ).isEmpty():
        next_slices = sequence(
            lit(num_probed), least("slices", lit(num_probed * _REACH_GROWTH)) - 1
        )
        components = connected_components(
            find_edges(
                _asking(_batch_probe_nodes(members, tree_size), next_slices)
            ).union(components)
        )
        num_probed *= _REACH_GROWTH
    return components


def _build_sharded_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Materialize a BK-tree (bucket, slice, slices, nodes, parents) for each slice that may hold an edge endpoint."""
    bucketed = assign_buckets(fingerprints, radius)
    shards = (
        assign_slices(bucketed, find_hot_buckets(bucketed, tree_size), "fingerprint")
        .repartition("bucket", "slice")
        .groupBy("bucket", "slice", "slices")
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .filter((F.size("nodes") > 1) | (col("slices") > 1))
    )
    schema = "bucket long, slice int, slices int, nodes array<long>, parents array<int>"
    return materialize(shards.mapInArrow(_build_tree_batches, schema))


def _batch_probe_nodes(members: DataFrame, size: int) -> DataFrame:
    """Group each bucket's members into batches of about `size` `nodes` that probe a tree together."""
    probe_nodes = members.select(
        "bucket", col("slices").alias("trees"), col("node").cast("long")
    )
    return (
        assign_slices(probe_nodes, find_hot_buckets(probe_nodes, size), "node")
        .groupBy("bucket", "slice", col("trees").alias("slices"))
        .agg(collect_list("node").alias("nodes"))
    )


def _asking(parties: DataFrame, slices: Column) -> DataFrame:
    """Fan out each batch of `nodes` as `queries` to the given `slices` of its bucket."""
    return parties.select(
        "bucket", explode(slices).alias("slice"), col("nodes").alias("queries")
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        nodes, sizes = flatten_lists(shards["nodes"])
        parents = build_trees(nodes, sizes).astype(np.int32)
        yield shards.append_column(
            "parents", pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], parents)
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TREE_BATCH_SIZE):
            yield _find_spanning_edges(batch.slice(start, _TREE_BATCH_SIZE), radius)


def _find_spanning_edges(probes: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search the trees and return at most one edge per fingerprint, regardless of the number of matches."""
    nodes, sizes = flatten_lists(probes["nodes"])
    queries, query_counts = flatten_lists(probes["queries"])
    forest = BKForest(nodes, flatten_lists(probes["parents"])[0], sizes)
    values, codes = np.unique(np.concatenate([queries, nodes]), return_inverse=True)
    roots = np.arange(len(values))
    for query, node in forest.search(
        queries, np.repeat(np.arange(len(probes)), query_counts), radius
    ):
        left = roots[codes[query]]
        right = roots[codes[len(queries) + node]]
        if (needs_merge := left != right).any():
            roots = find_component_roots(
                left[needs_merge], right[needs_merge], len(values)
            )[roots]
    merged = np.flatnonzero(roots != np.arange(len(values)))
    endpoints = [
        pa.array(values[indices]).cast(pa.string())
        for indices in (merged, roots[merged])
    ]
    return pa.record_batch(endpoints, names=["source", "target"])
