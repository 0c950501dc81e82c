"""Pigeonhole bucketing: any two 64-bit fingerprints within a Hamming radius share at least one bucket.

The bits are split into `radius + k` blocks. Fingerprints that differ in at most `radius` bits match on at
least `k` blocks, so with one bucket key per combination of `k` blocks, they share a key. A larger `k` gives
more keys and smaller buckets; it is chosen from the number of fingerprints and never affects the result.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.sources.scratch import materialize

FINGERPRINT_BITS = 64

_TARGET_BUCKET_SIZE = 256
_MAX_BLOCKS_PER_KEY = 4


def build_key_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return the bitmask of each bucket key as a signed long, sized for a table of `num_fingerprints` rows."""
    if not 0 <= radius <= FINGERPRINT_BITS - _MAX_BLOCKS_PER_KEY:
        raise ValueError(f"radius {radius} is out of range")
    for blocks_per_key in range(1, _MAX_BLOCKS_PER_KEY + 1):
        num_blocks = radius + blocks_per_key
        if num_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (
            FINGERPRINT_BITS * blocks_per_key / num_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = map(sum, combinations(blocks, blocks_per_key))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def assign_buckets(df: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one row per `bucket` of its `fingerprint`. Expects a materialized `df`."""
    keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask).cast("long")))
        for mask in build_key_masks(radius, df.count())
    ]
    return df.withColumn("bucket", explode(array(*keys)))


def find_hot_buckets(
    bucketed: DataFrame, slice_size: int, weight: Column | int = 1
) -> DataFrame:
    """Materialize (bucket, slices) for buckets that need splitting because their total `weight` exceeds `slice_size`."""
    num_slices = ceil(F.sum(lit(weight)) / slice_size).cast("int").alias("slices")
    return materialize(
        bucketed.groupBy("bucket").agg(num_slices).filter(col("slices") > 1)
    )


def assign_slices(
    bucketed: DataFrame, hot_buckets: DataFrame, key_column: str
) -> DataFrame:
    """Salt hot buckets: add each bucket's number of `slices` and a 0-based `slice` hashed from `key_column`."""
    return (
        bucketed.join(broadcast_if_small(hot_buckets), "bucket", "left")
        .withColumn("slices", coalesce("slices", lit(1)))
        .withColumn(
            "slice", pmod(xxhash64("bucket", key_column), col("slices")).cast("int")
        )
    )


def find_bucket_anchors(members: DataFrame, components: DataFrame) -> DataFrame:
    """Materialize one anchor (bucket, node) per bucket, from the component that holds the most of its `members`."""
    component_sizes = (
        _with_component(members, components).groupBy("bucket", "component").count()
    )
    largest_component = max_by("component", struct("count", "component")).alias("node")
    return materialize(component_sizes.groupBy("bucket").agg(largest_component))


def find_unanchored_members(
    members: DataFrame, anchors: DataFrame, components: DataFrame
) -> DataFrame:
    """Materialize the rows of `members` whose `node` is not connected to their bucket's anchor."""
    anchor_components = materialize_lookup(
        _with_component(anchors, components).drop("node")
    )
    unanchored = _with_component(members, components).join(
        anchor_components, ["bucket", "component"], "left_anti"
    )
    return materialize(unanchored.drop("component"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
