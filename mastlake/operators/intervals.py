"""Interval operations on timestamps given as integer seconds.

Windows are partitioned by key and day and run over rows pre-aggregated to one per second, so
their size does not depend on the key's traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from mastlake.functions.numbers import or_zero
from mastlake.functions.times import DAY, floor_to


def _running_window(*keys: str):
    window = Window.partitionBy(*keys).orderBy("second")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def merge_intervals(
    intervals: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`first`, `last`) that overlap or are less than `gap_seconds` apart.

    The `sum_cols` are summed. Intervals are merged within each day first; the result, at most
    one interval per `gap_seconds`, is then merged across days.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]

    def merge_per_group(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first")
        prev_max_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_interval = prev_max_end.isNull() | (
            col("first") - prev_max_end >= gap_seconds
        )
        return (
            df.withColumn("opening", when(is_new_interval, col("first")))
            .withColumn("opening", F.max("opening").over(window))
            .groupBy(*keys, col("opening").alias("first"))
            .agg(F.max("last").alias("last"), *sum_exprs)
        )

    per_second = intervals.groupBy(key, "first").agg(
        F.max("last").alias("last"), *sum_exprs
    )
    per_day = merge_per_group(
        per_second.withColumn("day", floor_to(col("first"), DAY)), key, "day"
    )
    return merge_per_group(per_day, key)


def count_concurrent_members(
    intervals: DataFrame, key: str, member_col: str
) -> DataFrame:
    """Count distinct concurrently active members per key, given non-empty intervals [`start`, `end`).

    Returns (key, second, active, seconds): the count `active` holds for `seconds` starting at `second`.
    Periods with no active members are omitted.
    """
    days = sequence(floor_to(col("start"), DAY), col("end") - 1, lit(DAY))
    endpoints = stack(
        lit(2),
        greatest("start", "day"),
        lit(1),
        least("end", col("day") + DAY),
        lit(-1),
    )
    member_deltas = (
        intervals.withColumn("day", explode(days))
        .select(key, member_col, "day", endpoints.alias("second", "change"))
        .groupBy(key, member_col, "day", "second")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .withColumn(
            "open", F.sum("change").over(_running_window(key, member_col, "day"))
        )
    )
    becomes_active = col("open") == col("change")
    becomes_inactive = col("open") == 0
    next_second = lead("second").over(Window.partitionBy(key, "day").orderBy("second"))
    return (
        member_deltas.filter(becomes_active | becomes_inactive)
        .groupBy(key, "day", "second")
        .agg(F.sum(when(becomes_active, 1).otherwise(-1)).alias("change"))
        .select(
            key,
            "second",
            F.sum("change").over(_running_window(key, "day")).alias("active"),
            (next_second - col("second")).alias("seconds"),
        )
        .filter(col("active") > 0)
    )


def count_events_in_ranges(ranges: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Count the events (key, second, events) in each distinct range (key, first, last), inclusive.

    Returns the ranges with `events` and `first_event`. To avoid a range join, range endpoints are
    sorted together with each day's events, and the count is a difference of running totals.
    """
    days = sequence(floor_to(col("first"), DAY), col("last"), lit(DAY))
    endpoints = stack(lit(2), col("first"), lit(-1), col("last"), lit(1))
    range_endpoints = (
        ranges.select(key, "first", "last")
        .distinct()
        .withColumn("day", explode(days))
        .select("*", endpoints.alias("second", "side"))
    )
    events_per_second = (
        events.groupBy(key, "second")
        .agg(F.sum("events").alias("events"))
        .withColumns({"day": floor_to(col("second"), DAY), "side": lit(0)})
    )
    reverse_window = (
        Window.partitionBy(key, "day")
        .orderBy(desc("second"), desc("side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first_event = (col("side") == -1) & (col("next_event") <= col("last"))
    return (
        range_endpoints.unionByName(events_per_second, allowMissingColumns=True)
        .withColumns(
            {
                "later_events": or_zero(F.sum("events").over(reverse_window)),
                "next_event": F.min(when(col("side") == 0, col("second"))).over(
                    reverse_window
                ),
            }
        )
        .filter(col("side") != 0)
        .groupBy(key, "first", "last")
        .agg(
            F.sum(-col("side") * col("later_events")).alias("events"),
            F.min(when(is_first_event, col("next_event"))).alias("first_event"),
        )
    )
