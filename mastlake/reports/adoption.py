"""5G adoption reports. Session feed records count as 5G usage.

Records are pre-aggregated to one row per subscriber and day, week or device model, so high-volume
gateway SIMs do not skew the per-subscriber windows. Unpartitioned windows run only on final
aggregates, with one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    least,
    sequence,
    try_divide,
    when,
)

from mastlake.functions.numbers import sum_where
from mastlake.functions.text import device_model
from mastlake.functions.times import week_start
from mastlake.operators.calendar import fill_missing_days
from mastlake.operators.joins import broadcast_if_small
from mastlake.operators.ranking import most_frequent
from mastlake.plans.lookups import current_cells, current_offers, with_cell
from mastlake.plans.usage import is_session, usage_records
from mastlake.sources.scratch import materialize


def _active_days(usage_df: DataFrame, *group_keys: str) -> DataFrame:
    return (
        usage_df.groupBy(*group_keys, "servedimsi", "usage_day")
        .agg(bool_or(is_session()).alias("on_5g"), F.sum("volume").alias("volume"))
        .dropna(subset=["servedimsi", "usage_day"])
    )


def _first_5g_day() -> Column:
    return F.min(when(col("on_5g"), col("usage_day"))).over(
        Window.partitionBy("servedimsi")
    )


def daily_adoption(usage_df: DataFrame) -> DataFrame:
    """Count active, active 5G, new 5G and cumulative 5G subscribers per day."""
    return (
        _active_days(usage_df)
        .withColumn("is_new", col("usage_day") == _first_5g_day())
        .groupBy("usage_day")
        .agg(
            count("*").alias("active"),
            count_if("on_5g").alias("active_5g"),
            count_if("is_new").alias("new_5g"),
        )
        .withColumn("total_5g", F.sum("new_5g").over(Window.orderBy("usage_day")))
        .withColumn("share_5g", col("active_5g") / col("active"))
    )


def adoption_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily 5G adoption: active, new and cumulative 5G subscribers."""
    return daily_adoption(usage_records(spark, data_dir))


def cohort_retention(usage_df: DataFrame) -> DataFrame:
    """Compute weekly 5G retention, with cohorts defined by each subscriber's first week on 5G."""
    cohort_week = F.min("week").over(Window.partitionBy("servedimsi"))
    # Every cohort member is active in week 0, so the maximum retained count is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_week"))
    return (
        usage_df.filter(is_session())
        .select("servedimsi", week_start("usage_day").alias("week"))
        .distinct()
        .dropna()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("retained"))
        .select(
            "cohort_week", "weeks_since", cohort_size.alias("cohort_size"), "retained"
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def adoption_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly 5G subscriber retention by adoption cohort."""
    return cohort_retention(usage_records(spark, data_dir))


def volume_uplift(usage_df: DataFrame) -> DataFrame:
    """Compare volume before and after each 5G adoption date that has a full week of data on both sides."""
    day_offset = datediff("usage_day", "first_5g_day")
    global_window = Window.partitionBy()
    has_full_weeks = col("first_5g_day").between(
        F.min("earliest").over(global_window) + 7,
        F.max("latest").over(global_window) - 7,
    )
    return (
        _active_days(usage_df)
        .withColumn("first_5g_day", _first_5g_day())
        .groupBy("servedimsi", "first_5g_day")
        .agg(
            sum_where(day_offset.between(-7, -1), "volume").alias("before"),
            sum_where(day_offset.between(1, 7), "volume").alias("after"),
            F.min("usage_day").alias("earliest"),
            F.max("usage_day").alias("latest"),
        )
        .groupBy("first_5g_day")
        .agg(
            count("*").alias("subscribers"),
            F.sum("before").alias("volume_before"),
            F.sum("after").alias("volume_after"),
            count_if(col("after") > col("before")).alias("grew"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        .withColumn("whole_weeks", has_full_weeks)
        .filter("whole_weeks")
        .drop("earliest", "latest", "whole_weeks")
        .withColumn("ratio", try_divide("volume_after", "volume_before"))
    )


def adoption_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers' data volume in the week before and the week after their first 5G use."""
    return volume_uplift(usage_records(spark, data_dir))


def rolling_activity(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Compute exact daily and trailing seven-day subscriber counts per region, overall and on 5G.

    Each active day is exploded into a seven-day range, truncated before the subscriber's next active
    day. The ranges never overlap, which avoids both double counting and a rolling distinct count.
    """
    subscriber_window = Window.partitionBy("region", "servedimsi").orderBy("usage_day")
    range_end = least(
        lead("usage_day").over(subscriber_window) - 1, col("usage_day") + 6
    )
    last_5g_day = F.max(when(col("on_5g"), col("usage_day"))).over(subscriber_window)
    counts_df = materialize(
        _active_days(with_cell(usage_df, cells_df, "region"), "region")
        .withColumns(
            {
                "active_day": col("usage_day"),
                "until": range_end,
                "last_on_5g": last_5g_day,
            }
        )
        .withColumn("usage_day", explode(sequence("active_day", "until")))
        .groupBy("region", "usage_day")
        .agg(
            count_if(col("usage_day") == col("active_day")).alias("active_1d"),
            count("*").alias("active_7d"),
            count_if(datediff("usage_day", "last_on_5g") < 7).alias("active_5g_7d"),
        )
    )
    return fill_missing_days(
        counts_df, "region", counts_df.filter(col("active_1d") > 0).select("usage_day")
    )


def rolling_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and trailing seven-day active subscribers per region, overall and on 5G."""
    return rolling_activity(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def offer_transitions(usage_df: DataFrame, offers_df: DataFrame) -> DataFrame:
    """Count changes in subscribers' most frequent offer between consecutive active days."""

    def get_line_type_lookup(prefix: str) -> DataFrame:
        lookup_df = offers_df.select("ofr_id", "line_type").toDF(
            f"{prefix}_offer", f"{prefix}_line_type"
        )
        return broadcast_if_small(lookup_df)

    offer_ids_df = broadcast_if_small(
        offers_df.select(col("ofr_id").alias("offering_id"))
    )
    rated_df = usage_df.dropna(subset=["servedimsi", "usage_day"]).join(
        offer_ids_df, "offering_id", "left_semi"
    )
    previous_offer = lag("offering_id").over(
        Window.partitionBy("servedimsi").orderBy("usage_day")
    )
    return (
        most_frequent(rated_df, ["servedimsi", "usage_day"], "offering_id")
        .select(
            "servedimsi",
            previous_offer.alias("from_offer"),
            col("offering_id").alias("to_offer"),
        )
        .filter(col("from_offer") != col("to_offer"))
        .groupBy("from_offer", "to_offer")
        .agg(
            count("*").alias("moves"), count_distinct("servedimsi").alias("subscribers")
        )
        .join(get_line_type_lookup("from"), "from_offer")
        .join(get_line_type_lookup("to"), "to_offer")
        .select(
            "from_offer",
            "to_offer",
            "from_line_type",
            "to_line_type",
            "moves",
            "subscribers",
        )
    )


def offer_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between offers, with their line types, to track migration to 5G offers."""
    return offer_transitions(
        usage_records(spark, data_dir), current_offers(spark, data_dir)
    )


def model_readiness(usage_df: DataFrame) -> DataFrame:
    """Count each model's devices, subscribers, 5G subscribers and subscribers with no 5G usage on any device."""
    subscriber_devices_df = materialize(
        usage_df.dropna(subset="servedimsi")
        .groupBy("servedimsi", "device")
        .agg(bool_or(is_session()).alias("on_5g"))
        .withColumn("model", device_model("device"))
    )
    users_df = (
        subscriber_devices_df.groupBy("model", "servedimsi")
        .agg(bool_or("on_5g").alias("on_5g"))
        .withColumn(
            "ever_on_5g", bool_or("on_5g").over(Window.partitionBy("servedimsi"))
        )
        .groupBy("model")
        .agg(
            count("*").alias("subscribers"),
            count_if("on_5g").alias("subscribers_5g"),
            count_if(~col("ever_on_5g")).alias("never_5g"),
        )
    )
    devices_df = subscriber_devices_df.groupBy("model").agg(
        count_distinct("device").alias("devices")
    )
    return devices_df.join(users_df, "model").withColumn(
        "share_5g", col("subscribers_5g") / col("subscribers")
    )


def device_model_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5G adoption per device model, to identify 5G-capable models and owners who have yet to adopt."""
    return model_readiness(usage_records(spark, data_dir))
