"""Helpers for joining large tables to lookups that are usually, but not guaranteed to be, small."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from mastlake.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.mastlake.broadcastLimitBytes"
# File size estimates use the on-disk size, so leave headroom for data that is much larger once decompressed.
DEFAULT_BROADCAST_LIMIT = 16 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes, which for files is their on-disk size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Mark `df` for broadcast only if its estimated size is within the session's limit and `at_most` bytes.

    Otherwise the join shuffles, and adaptive query execution (AQE) splits skewed partitions.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return broadcast(df) if estimate_size_bytes(df) <= min(limit, at_most) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup of unknown size derived from a large table, and broadcast it if small.

    Materializing reveals its size before the other side is shuffled unnecessarily. If it is too
    large to broadcast, it enters the join as a plain scan; AQE cannot split a skewed partition
    when one side of the join comes directly from an aggregation.
    """
    return broadcast_if_small(materialize(df))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
