"""Top-N selection and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from mastlake.operators.joins import join_null_safe, materialize_lookup
from mastlake.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key according to `order_by`, with their 1-based `position`.

    Spark also applies the limit map-side, so each task shuffles at most `limit` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls rank lowest."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1).drop("position")


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value of `value_col` per key, breaking ties by the smallest value."""
    counts = df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    return top_per_key(counts, keys, [desc("count"), value_col], 1).select(
        *keys, value_col
    )


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add an exact 1-based `row_no` by `order_by` and the count `group_rows`, per key or globally if no keys.

    A window would sort a whole group in one task. Instead, range partitioning distributes the group,
    each task numbers its own partition, and only per-partition row counts are combined to compute offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("rows"), F.max("_id").alias("last_id"))
        .select(
            *keys,
            "_slice",
            (F.sum("rows").over(group_window.orderBy("_slice")) - col("last_id")).alias(
                "_shift"
            ),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    return (
        join_null_safe(
            partitioned_df, materialize_lookup(offsets), [*keys, "_slice"], "inner"
        )
        .withColumn("row_no", col("_id") + col("_shift"))
        .drop("_slice", "_id", "_shift")
    )
