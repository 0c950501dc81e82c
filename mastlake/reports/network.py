"""Cell load and subscriber mobility reports for capacity and coverage planning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from mastlake.functions.evaluation import with_pushdown_barrier
from mastlake.functions.times import (
    DAY,
    HOUR,
    floor_to,
    from_seconds,
    is_night,
    is_office_hours,
    to_seconds,
)
from mastlake.operators.graphs import page_rank
from mastlake.operators.intervals import count_concurrent_members
from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import is_session, slot_intervals, usage_records

MAX_MOVE_SECONDS = HOUR


def _valid_intervals(
    intervals_df: DataFrame, *columns: str, shortest: int
) -> DataFrame:
    """Select `columns` from intervals with a cell and a valid duration, adding `start` and `end` in seconds."""
    return (
        intervals_df.select(
            "cell_id", *columns, with_pushdown_barrier("start_ts", "seconds")
        )
        .filter(col("cell_id").isNotNull() & col("seconds").between(shortest, DAY))
        .withColumn("start", to_seconds(col("start_ts")))
        .withColumn("end", col("start") + col("seconds"))
    )


def hourly_load(intervals_df: DataFrame) -> DataFrame:
    """Prorate each interval's volume across the clock hours it spans, without losing bytes to rounding."""

    def cumulative_volume_at(time_expr: str) -> Column:
        # Compute volume * elapsed DIV seconds in two parts to avoid integer overflow.
        elapsed = f"(least(greatest({time_expr}, start), end) - start)"
        return expr(
            f"volume DIV seconds * {elapsed} + volume % seconds * {elapsed} DIV seconds"
        )

    hours = sequence(
        floor_to(col("start"), HOUR), greatest("start", col("end") - 1), lit(HOUR)
    )
    prorated_volume = cumulative_volume_at(f"hour + {HOUR}") - cumulative_volume_at(
        "hour"
    )
    hourly_volume = when(col("seconds") == 0, col("volume")).otherwise(prorated_volume)
    day = floor_to(col("hour"), DAY)
    busy_hour_window = Window.partitionBy("cell_id", day).orderBy(
        desc("volume"), "hour"
    )
    return (
        _valid_intervals(intervals_df, "uplink", "downlink", shortest=0)
        .withColumn("volume", col("uplink") + col("downlink"))
        .withColumn("hour", explode(hours))
        .groupBy("cell_id", "hour")
        .agg(F.sum(hourly_volume).alias("volume"), count("*").alias("intervals"))
        .select(
            "cell_id",
            from_seconds(col("hour")).alias("hour_start"),
            "volume",
            "intervals",
            (row_number().over(busy_hour_window) == 1).alias("is_busy_hour"),
        )
    )


def cell_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly slot traffic per cell, flagging each day's busy hour."""
    return hourly_load(slot_intervals(spark, data_dir))


def peak_concurrency(intervals_df: DataFrame) -> DataFrame:
    """Compute peak concurrent subscribers, earliest peak timestamp and total busy time per cell."""
    valid_df = _valid_intervals(intervals_df, "servedimsi", shortest=1).dropna(
        subset="servedimsi"
    )
    concurrency_df = count_concurrent_members(valid_df, "cell_id", "servedimsi")
    return concurrency_df.groupBy("cell_id").agg(
        F.max("active").alias("peak"),
        from_seconds(max_by("second", struct("active", -col("second")))).alias(
            "peak_ts"
        ),
        F.sum("seconds").alias("busy_seconds"),
    )


def cell_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent subscribers per cell."""
    return peak_concurrency(slot_intervals(spark, data_dir))


def movement_graph(usage_df: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Count cell transitions: a subscriber's consecutive records in different cells within an hour.

    The window is partitioned by subscriber and time bucket to avoid sorting a subscriber's full history.
    Records in a bucket's last hour are replicated to the next bucket, where they can only start a transition.
    """
    bucket_seconds = bucket_hours * HOUR
    buckets = sequence(
        floor_to(col("second"), bucket_seconds),
        col("second") + MAX_MOVE_SECONDS,
        lit(bucket_seconds),
    )
    bucket_window = Window.partitionBy("servedimsi", "slice").orderBy(
        "second", "cell_id"
    )
    return (
        usage_df.select(
            "servedimsi", to_seconds(col("usage_ts")).alias("second"), "cell_id"
        )
        .dropna(subset=["servedimsi", "cell_id"])
        .distinct()
        .withColumn("slice", explode(buckets))
        .withColumns(
            {
                "from_cell": lag("cell_id").over(bucket_window),
                "elapsed": col("second") - lag("second").over(bucket_window),
            }
        )
        .filter(
            f"second >= slice AND from_cell != cell_id AND elapsed <= {MAX_MOVE_SECONDS}"
        )
        .groupBy("from_cell", col("cell_id").alias("to_cell"))
        .agg(
            count("*").alias("moves"), count_distinct("servedimsi").alias("subscribers")
        )
    )


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of subscriber movements between cells, showing where coverage must be continuous."""
    return movement_graph(usage_records(spark, data_dir))


def cell_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells by PageRank in the movement graph, to prioritize upgrades along travel routes."""
    edges_df = cell_transitions(spark, data_dir).select(
        "from_cell", "to_cell", "subscribers"
    )
    return page_rank(edges_df.toDF("source", "target", "weight")).withColumnRenamed(
        "node", "cell_id"
    )


def commutes(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Count subscribers by their most frequent commune at night (home) and during office hours (work).

    Ties are broken by ascending name. Subscribers without a location in both periods are excluded.
    """

    def most_frequent_location(period: str) -> Column:
        has_location = (
            (col(period) > 0) & col("wilaya").isNotNull() & col("commune").isNotNull()
        )
        return F.min(
            when(has_location, struct(-col(period), "wilaya", "commune"))
        ).alias(period)

    locations = {
        f"{kind}_{name}": col(kind)[name]
        for kind in ("home", "work")
        for name in ("wilaya", "commune")
    }
    return (
        with_cell(usage_df.dropna(subset="servedimsi"), cells_df, "wilaya", "commune")
        .groupBy("servedimsi", "wilaya", "commune")
        .agg(
            count_if(is_night("usage_ts")).alias("home"),
            count_if(is_office_hours("usage_ts")).alias("work"),
            bool_or(is_session()).alias("on_5g"),
        )
        .groupBy("servedimsi")
        .agg(
            most_frequent_location("home"),
            most_frequent_location("work"),
            bool_or("on_5g").alias("on_5g"),
        )
        .dropna(subset=["home", "work"])
        .withColumns(locations)
        .groupBy(*locations)
        .agg(count("*").alias("subscribers"), count_if("on_5g").alias("subscribers_5g"))
    )


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers by home and work commune, to identify areas that need a joint 5G rollout."""
    return commutes(usage_records(spark, data_dir), current_cells(spark, data_dir))
