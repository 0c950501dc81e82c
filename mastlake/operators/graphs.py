"""Connected components and PageRank over edge lists with the string columns `source` and `target`."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
)

from mastlake.operators.joins import broadcast_if_small, estimate_size_bytes
from mastlake.sources.scratch import materialize

# With Spark's default Arrow batch size, a task holds at most a million edges at a time.
_BATCHES_PER_CHUNK = 100
_EDGE_BYTES_PER_TASK = 4 << 20
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the undirected `edges`; the component id is a member node.

    Each pass contracts the components found locally within each task, merges every node into one
    of its candidate roots, and continues with the remaining edges between roots. Roots are chosen
    by a hash that is reseeded on each pass, so even a long chain shrinks by a constant factor each
    time. The edges of a high-degree node never have to be collected in a single task.
    """
    edges = materialize(edges.select("source", "target").distinct())
    mappings = []
    for pass_no in count():
        # Coalesce because larger partitions let each task contract more of the graph.
        coalesced = edges.coalesce(
            estimate_size_bytes(edges) // _EDGE_BYTES_PER_TASK + 1
        )
        local_roots = materialize(
            coalesced.mapInPandas(
                partial(_contract_local_components, pass_no),
                "node string, root string, rank long",
            )
        )
        mapping = materialize(
            local_roots.groupBy("node").agg(min_by("root", "rank").alias("component"))
        )
        mappings.append(mapping)
        edges = materialize(
            _relabel(_relabel(local_roots, "node", mapping), "root", mapping)
            .where(col("node") != col("root"))
            .select(
                least("node", "root").alias("source"),
                greatest("node", "root").alias("target"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel(mapping, "component", components))
    return components


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(
        mapping.select(col("node").alias("old"), col("component").alias("new"))
    )
    joined = df.join(lookup, col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def _contract_local_components(
    pass_no: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pd.concat(chunk)
        codes, nodes = pd.factorize(np.concatenate([edges["source"], edges["target"]]))
        ranks = pd.util.hash_array(nodes, hash_key=f"{pass_no:016d}").view(np.int64)
        rank_order = np.argsort(ranks)
        sources, targets = np.split(np.argsort(rank_order)[codes], 2)
        roots = rank_order[find_component_roots(sources, targets, len(nodes))]
        yield pd.DataFrame(
            {"node": nodes[rank_order], "root": nodes[roots], "rank": ranks[roots]}
        )


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorised union-find."""
    parent = np.arange(num_nodes)
    while not np.array_equal(left := parent[sources], right := parent[targets]):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank (node, score) over directed edges with a positive `weight`.

    Initial scores are uniform. Score that is redistributed uniformly, by teleportation or from dangling
    nodes, passes through a virtual node with a null id. This makes each iteration a single join and
    aggregation, with no global total to collect between iterations.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    endpoints = stack(lit(2), col("source"), col("weight"), col("target"), lit(None))
    nodes = materialize(
        edges.select(endpoints.alias("node", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
    )
    virtual_node = lit(None).cast("string")
    edge_transitions = edges.join(
        broadcast_if_small(nodes), col("source") == col("node")
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    transitions_to_nodes = edge_transitions.union(
        nodes.select(virtual_node, "node", lit(1 / max(nodes.count(), 1)))
    )
    # Each transition into a node also sends the virtual node the fraction to be redistributed uniformly.
    teleport_prob = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    transitions_to_virtual = (
        transitions_to_nodes.join(
            broadcast_if_small(nodes), col("target") == col("node")
        )
        .groupBy("source", virtual_node.alias("target"))
        .agg(F.sum(col("share") * teleport_prob).alias("share"))
    )
    transitions = materialize(transitions_to_nodes.unionByName(transitions_to_virtual))

    scores = (
        transitions.where(col("source").isNull())
        .select("target", "share")
        .toDF("node", "score")
    )
    for step in range(1, iterations + 1):
        scores = (
            transitions.join(scores, col("source").eqNullSafe(col("node")))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("share") * col("score")).alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < iterations:
            scores = materialize(scores)
    return scores.where(col("node").isNotNull())
