"""Standalone queries for the KPI's intermediate results, used to trace how a KPI row was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mastlake.functions.numbers import or_zero
from mastlake.plans import enrichment, kpi, lookups
from mastlake.plans.lookups import LOCATION_COLUMNS
from mastlake.plans.usage import is_session, valid_usage
from mastlake.sources.dataset import Dataset
from mastlake.sources.staging import Staging

_BY_SIM = ["servedimsi"]


def offer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer rows that usage is joined to. An id that occurs twice doubles its volume."""
    return lookups.offer_lookup(Dataset(spark, data_dir).table("offers"))


def cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell rows that usage is joined to, with coordinates parsed as in the KPI."""
    return lookups.cell_lookup(Dataset(spark, data_dir).table("cell_sites"))


def distinct_5g_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SIMs whose slot traffic the KPI promotes to 5G."""
    return enrichment.distinct_5g_subscribers(
        Dataset(spark, data_dir).table("session_usage")
    )


def _location_counts(staging: Staging) -> DataFrame:
    return kpi.location_counts(valid_usage(staging), staging, _BY_SIM)


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts per subscriber, feed and location that determine the KPI's location."""
    counts = _location_counts(Dataset(spark, data_dir).staging()).filter(
        kpi.has_location()
    )
    return counts.select(
        "servedimsi", "feed", *LOCATION_COLUMNS, col("rows").alias("records")
    )


def feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's volumes, tariff and most frequent location per feed, before merging feeds."""
    totals = kpi.feed_totals(
        _location_counts(Dataset(spark, data_dir).staging()), _BY_SIM
    )
    location_columns = (f"location.{name}" for name in LOCATION_COLUMNS)
    return totals.filter(col("rows") > 0).select(
        "servedimsi",
        "feed",
        col("rows").alias("records"),
        "uplink",
        "downlink",
        "tariff.*",
        *location_columns,
    )


def slot_totals_by_line_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum slot volume per subscriber and line type after promotion, exposing the 3G share of `vol_4g`."""
    return (
        enrichment.usage_by_tariff(Dataset(spark, data_dir).staging())
        .filter(~is_session())
        .groupBy("servedimsi", "line_type")
        .agg(
            F.sum("rows").alias("records"),
            *(F.sum(name).alias(name) for name in ("uplink", "downlink")),
        )
    )


def compare_feeds(staging: Staging) -> DataFrame:
    """Return each feed's contribution to a subscriber's KPI row."""
    session_rows = or_zero("session.rows")
    slot_rows = or_zero("slot.rows")
    presence = (
        when(slot_rows == 0, "session")
        .when(session_rows == 0, "slot")
        .otherwise("both")
    )
    totals = kpi.subscriber_totals(valid_usage(staging), staging, _BY_SIM)
    return totals.filter(col("has_offer") & col("servedimsi").isNotNull()).select(
        "servedimsi",
        presence.alias("presence"),
        session_rows.alias("session_rows"),
        slot_rows.alias("slot_rows"),
        col("session.uplink").alias("session_uplink"),
        col("session.downlink").alias("session_downlink"),
        when(slot_rows > 0, col("vol_4g")).alias("slot_4g"),
        when(slot_rows > 0, col("vol_5g") - or_zero("session.vol_5g")).alias("slot_5g"),
        col("session.location.wilaya").alias("session_wilaya"),
        col("slot.location.wilaya").alias("slot_wilaya"),
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's totals and most frequent province across the two feeds."""
    return compare_feeds(Dataset(spark, data_dir).staging())
