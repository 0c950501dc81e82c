"""Service quality reports: dropped connections, 5G fallback and roaming."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    sqrt,
    struct,
    try_divide,
    when,
)

from mastlake.functions.numbers import sum_where
from mastlake.operators.joins import broadcast_if_small
from mastlake.plans.lookups import current_cells, site_launch_days, with_cell
from mastlake.plans.usage import (
    CAUSE_NORMAL_CLOSE,
    CAUSE_DROPPED,
    is_session,
    typed_records,
    usage_records,
    valid_sessions,
    valid_usage,
)
from mastlake.sources.dataset import Dataset

DEFAULT_HOME_NETWORK = "00101"

_Z_SCORE_THRESHOLD = 3
# Avoid false positives: across thousands of low-traffic cells, smaller drop counts occur by chance.
_MIN_DROPS = 5


def connection_close_causes(usage_df: DataFrame) -> DataFrame:
    """Deduplicate closing records to one (cell_id, causeforrecclosing) row per closed connection.

    The latest record is kept, with ties resolved in favour of a drop. Records missing an IMSI or a
    charging ID can only be distinguished by timestamp and cell.
    """
    closing_df = typed_records(usage_df, "causeforrecclosing").filter(
        col("causeforrecclosing").isin(CAUSE_NORMAL_CLOSE, CAUSE_DROPPED)
    )
    has_null_key = isnull("servedimsi") | isnull("chargingid")
    return (
        closing_df.groupBy(
            "feed",
            "servedimsi",
            "chargingid",
            when(has_null_key, struct("usage_ts", "cell_id")),
        )
        .agg(F.max(struct("usage_ts", "causeforrecclosing", "cell_id")).alias("ending"))
        .select("ending.cell_id", "ending.causeforrecclosing")
    )


def drop_rates(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute the closed connection count and drop rate per known cell.

    `is_degraded` flags cells whose drop rate is significantly above the baseline for their technology.
    """
    cause = col("causeforrecclosing")
    tech_window = Window.partitionBy("technologie")
    ended = col("ended")
    dropped = col("dropped")
    baseline = col("usual_rate")
    control_limit = baseline + _Z_SCORE_THRESHOLD * sqrt(
        baseline * (1 - baseline) / ended
    )
    return (
        connection_close_causes(usage_df)
        .groupBy("cell_id")
        .agg(
            count("*").alias("ended"), count_if(cause == CAUSE_DROPPED).alias("dropped")
        )
        .join(
            broadcast_if_small(cells_df.select("cell_id", "technologie", "wilaya")),
            "cell_id",
        )
        .select(
            "cell_id",
            "technologie",
            "wilaya",
            ended,
            dropped,
            (dropped / ended).alias("drop_rate"),
        )
        .withColumn(
            "usual_rate",
            F.sum(dropped).over(tech_window) / F.sum(ended).over(tech_window),
        )
        .withColumn(
            "is_degraded", (dropped >= _MIN_DROPS) & (col("drop_rate") > control_limit)
        )
    )


def cell_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connection drop rates per cell and flag cells that underperform their technology's baseline."""
    return drop_rates(
        valid_usage(Dataset(spark, data_dir).staging()), current_cells(spark, data_dir)
    )


def fallback_volumes(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Split each 5G site's volume since launch by feed, for subscribers who used 5G on the same day.

    The KPI cannot show this because it reclassifies their slot traffic as 5G. Traffic on other sites is
    retained with a null `site_id` until those subscribers have been identified.
    """
    live_site_id = when(col("usage_day") >= col("launch_day"), col("site_id")).alias(
        "site_id"
    )
    volume_5g = col("volume_5g")
    fallback_volume = col("fallback_volume")
    valid_df = usage_df.dropna(subset=["servedimsi", "usage_day"])
    return (
        with_cell(valid_df, site_launch_days(cells_df), "site_id", "launch_day")
        .groupBy("servedimsi", "usage_day", live_site_id)
        .agg(
            bool_or(is_session()).alias("on_5g"),
            sum_where(is_session(), "volume").alias("volume_5g"),
            sum_where(~is_session(), "volume").alias("fallback_volume"),
        )
        .withColumn(
            "on_5g",
            bool_or("on_5g").over(Window.partitionBy("servedimsi", "usage_day")),
        )
        .filter(col("on_5g") & col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(
            count_distinct("servedimsi").alias("subscribers_5g"),
            F.sum(volume_5g).alias("volume_5g"),
            F.sum(fallback_volume).alias("fallback_volume"),
        )
        .withColumn(
            "fallback_share", try_divide(fallback_volume, volume_5g + fallback_volume)
        )
    )


def site_5g_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 5G subscriber traffic falls back to older technology at each 5G site."""
    return fallback_volumes(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def use_abroad(session_df: DataFrame, home_network: str) -> DataFrame:
    """Aggregate roaming session traffic by day and serving network, excluding `home_network`."""
    serving_network = col("sgsnplmnidentifier")
    roaming_df = valid_sessions(
        session_df.filter(~serving_network.isin("", home_network))
    )
    return (
        typed_records(roaming_df, serving_network.alias("visited_network"))
        .groupBy("visited_network", "usage_day")
        .agg(
            count_distinct("servedimsi").alias("subscribers"),
            count("*").alias("records"),
            F.sum("volume").alias("volume"),
        )
    )


def roaming_usage(
    spark: SparkSession, data_dir: str, home_network: str = DEFAULT_HOME_NETWORK
) -> DataFrame:
    """Report daily roaming traffic, which the KPI counts as the home operator's 5G traffic."""
    return use_abroad(Dataset(spark, data_dir).table("session_usage"), home_network)
