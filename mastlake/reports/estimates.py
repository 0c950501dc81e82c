"""Single-pass approximate aggregations using mergeable sketches, with shuffle size independent of traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from mastlake.functions.times import week_start
from mastlake.operators.merge import repartition_for_write
from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import usage_records
from mastlake.sources.tables import Table
from mastlake.sources.warehouse import Warehouse

DAILY_SUMMARIES = "daily_subscriber_summaries"

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_PRECISION = 14
# The rank error is at most 1/5000 of a group's row count.
_PERCENTILE_ACCURACY = 5000
# Enough counters to keep the count error below 0.1% of the feed's records.
_TRACKED_VALUES = 3000

_SUMMARY_SCHEMA = "wilaya string, usage_day date, records bigint, subscribers binary"


def summaries_table(warehouse: Warehouse) -> Table:
    """Return the table of record counts and subscriber sketches per province and day."""
    return warehouse.table(DAILY_SUMMARIES, _SUMMARY_SCHEMA, "usage_day")


def store_daily_summaries(
    warehouse: Warehouse, usage_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    """Store a HyperLogLog sketch of subscribers for each province and day in `usage_df`.

    Overwrites only the partitions for those days. Returns all stored summaries.
    """
    table = summaries_table(warehouse)
    sketch = hll_sketch_agg("servedimsi", _HLL_PRECISION)
    summaries_df = (
        with_cell(usage_df, cells_df, "wilaya")
        .dropna(subset=["servedimsi", "usage_day", "wilaya"])
        .groupBy("wilaya", "usage_day")
        .agg(count("*").alias("records"), sketch.alias("subscribers"))
    )
    table.replace(repartition_for_write(table, summaries_df), partitions=[])
    return table.read()


def subscribers_by_period(summaries_df: DataFrame) -> DataFrame:
    """Roll up daily summaries into record counts and subscriber estimates per province by day, week and overall."""
    period_starts = {
        "day": col("usage_day"),
        "week": week_start("usage_day"),
        "all": F.min("usage_day").over(Window.partitionBy("wilaya")),
    }
    return (
        summaries_df.withColumns(period_starts)
        .unpivot(
            ["wilaya", "records", "subscribers"],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy("wilaya", "period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("subscribers")).alias("subscribers"),
        )
    )


def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct subscribers per province by day, week and overall."""
    usage_df = usage_records(spark, data_dir)
    cells_df = current_cells(spark, data_dir)
    return subscribers_by_period(
        store_daily_summaries(Warehouse.scratch(spark), usage_df, cells_df)
    )


def volume_percentiles(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 and exact maximum volume per feed and region."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "volume", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        with_cell(usage_df, cells_df, "region")
        .groupBy("feed", "region")
        .agg(
            count("*").alias("records"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("volume").alias("max_volume"),
        )
    )


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and tail percentiles of record volume per feed and region."""
    return volume_percentiles(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def heavy_hitters(usage_df: DataFrame) -> DataFrame:
    """Return every SIM, cell and offer found in at least 1% of a feed's records, and none below 0.5%."""
    key_columns = ["servedimsi", "cell_id", "offering_id"]
    top_k_exprs = [
        expr(f"approx_top_k({column}, 200, {_TRACKED_VALUES}) AS {column}")
        for column in key_columns
    ]
    # The threshold is midway between 0.5% and 1% to allow for estimation error in either direction.
    is_heavy_hitter = col("records") >= 0.0075 * col("feed_records")
    return (
        usage_df.groupBy("feed")
        .agg(count("*").alias("feed_records"), *top_k_exprs)
        .unpivot(["feed", "feed_records"], key_columns, "kind", "counts")
        .select(
            "feed",
            "kind",
            inline("counts").alias("key_value", "records"),
            "feed_records",
        )
        .filter(col("key_value").isNotNull() & is_heavy_hitter)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SIMs, cells and offers that account for a large share of a feed's records."""
    return heavy_hitters(usage_records(spark, data_dir))
