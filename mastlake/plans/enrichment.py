"""Enrich usage with offer and cell lookups, following the KPI's join rules.

Records without an eligible offer are dropped, records without a matching cell are kept, and a record
counts once per pair of matching lookup rows. `enrich_*` return the joined rows; `weight_by_*` compute
the same totals from pre-aggregated usage, avoiding the join fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from mastlake.dates import DEFAULT_RUN_DATE, parse_date
from mastlake.functions.numbers import null_safe_sum, or_zero
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.plans.lookups import (
    LOCATION_COLUMNS,
    TARIFF_COLUMNS,
    cell_lookup,
    offers_by_feed,
)
from mastlake.plans.usage import (
    is_valid_record,
    is_session,
    valid_sessions,
    valid_slots,
    valid_usage,
)
from mastlake.sources.dataset import Dataset
from mastlake.sources.staging import Staging


def distinct_5g_subscribers(session: DataFrame) -> DataFrame:
    """Return the distinct SIMs with a valid session record, even if its offer is unknown."""
    return (
        session.filter(is_valid_record("session"))
        .select("servedimsi")
        .dropna()
        .distinct()
    )


def promote_line_type(line_type: Column, on_5g: Column) -> Column:
    """Classify all slot traffic of a 5G subscriber as 5G, regardless of the offer's line type."""
    return when(on_5g, "5G").otherwise(line_type)


def enrich_sessions(staging: Staging, run_date: date | str) -> DataFrame:
    """Add tariff and location to valid session records. Unparseable volumes stay null."""
    return _enrich(valid_sessions(staging.session), staging, run_date, col("line_type"))


def enrich_slots(staging: Staging, run_date: date | str) -> DataFrame:
    """Return valid slot records with summed slot volumes, location and tariff after 5G promotion."""
    subscribers_5g = materialize_lookup(
        distinct_5g_subscribers(staging.session)
    ).withColumn("on_5g", lit(True))
    flagged_slots = valid_slots(staging.slot).join(subscribers_5g, "servedimsi", "left")
    return _enrich(
        flagged_slots,
        staging,
        run_date,
        promote_line_type(col("line_type"), col("on_5g")),
    )


def _enrich(
    usage: DataFrame, staging: Staging, run_date: date | str, line_type: Column
) -> DataFrame:
    return (
        usage.join(
            broadcast_if_small(offers_by_feed(staging.offers)), ["feed", "offering_id"]
        )
        .join(broadcast_if_small(cell_lookup(staging.cells)), "cell_id", "left")
        .select(
            lit(str(parse_date(run_date))).alias("date"),
            "servedimsi",
            "offering_id",
            "cell_id",
            line_type.alias("line_type"),
            "main_tp",
            "tariff_profile",
            col("uplink").alias("uplink_vol"),
            col("downlink").alias("downlink_vol"),
            *LOCATION_COLUMNS,
        )
    )


def enrich_session_usage(
    spark: SparkSession, data_dir: str, run_date: date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return cleaned session records with their offer and cell location, as counted by the KPI."""
    return enrich_sessions(Dataset(spark, data_dir).staging(), run_date)


def enrich_slot_usage(
    spark: SparkSession, data_dir: str, run_date: date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return summed slot records with offer and location, marking 5G subscribers' traffic as 5G."""
    return enrich_slots(Dataset(spark, data_dir).staging(), run_date)


def group_usage(usage: DataFrame, *keys: str) -> DataFrame:
    """Aggregate usage records into `rows`, `uplink` and `downlink` per key, feed, offer and cell."""
    return usage.groupBy(*keys, "feed", "offering_id", "cell_id").agg(
        count("*").alias("rows"),
        F.sum("uplink").alias("uplink"),
        F.sum("downlink").alias("downlink"),
    )


def weight_by_offers(grouped_usage: DataFrame, offers: DataFrame) -> DataFrame:
    """Scale grouped usage by the number of eligible offer rows; `rows` is 0 if none match.

    Adds `tariff`, the minimum matching tariff, and `offer_5g_volume`, the volume under 5G offers.
    """
    weights = offers_by_feed(offers).groupBy("feed", "offering_id")
    weights = weights.agg(
        count("*").alias("matches"),
        count_if(col("line_type") == "5G").alias("matches_5g"),
        F.min(struct(*TARIFF_COLUMNS)).alias("tariff"),
    )
    offer_5g_volume = null_safe_sum("uplink", "downlink") * col("matches_5g")
    return (
        grouped_usage.join(broadcast_if_small(weights), ["feed", "offering_id"], "left")
        .withColumns(
            {"offer_5g_volume": offer_5g_volume, **_scale_measures(col("matches"))}
        )
        .drop("matches", "matches_5g")
    )


def weight_by_cells(
    grouped_usage: DataFrame, cells: DataFrame, *location_columns: str
) -> DataFrame:
    """Scale grouped usage by the number of matching cell rows, split by `location_columns`."""
    weights = (
        cell_lookup(cells)
        .groupBy("cell_id", *location_columns)
        .agg(count("*").alias("matches"))
    )
    return (
        grouped_usage.join(broadcast_if_small(weights), "cell_id", "left")
        .withColumns(_scale_measures(coalesce("matches", lit(1))))
        .drop("matches")
    )


def usage_by_tariff(staging: Staging) -> DataFrame:
    """Return enriched `rows`, `uplink` and `downlink` totals per SIM, feed, offer and promoted tariff."""
    tariffs = (
        offers_by_feed(staging.offers)
        .groupBy("feed", "offering_id", *TARIFF_COLUMNS)
        .count()
    )
    on_5g = col("servedimsi").isNotNull() & bool_or(is_session()).over(
        Window.partitionBy("servedimsi")
    )
    line_type = promote_line_type(col("line_type"), col("promoted"))
    return (
        weight_by_cells(valid_usage(staging).withColumn("rows", lit(1)), staging.cells)
        .groupBy("servedimsi", "feed", "offering_id")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "uplink", "downlink")))
        .withColumn("promoted", on_5g & ~is_session())
        .join(broadcast_if_small(tariffs), ["feed", "offering_id"])
        .withColumns({"line_type": line_type, **_scale_measures(col("count"))})
        .drop("promoted", "count")
    )


def _scale_measures(factor: Column) -> dict[str, Column]:
    volumes = {name: col(name) * factor for name in ("uplink", "downlink")}
    return {"rows": col("rows") * or_zero(factor), **volumes}
