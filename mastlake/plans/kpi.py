"""The daily subscriber KPI: each SIM's 4G and 5G volume, tariff and most frequent location.

Each feed is scanned once. The first shuffle aggregates to one row per SIM, offer and cell, which allows
map-side aggregation and reduces skew from gateway SIMs. The second repartitions by SIM, so all
remaining steps, including 5G promotion, run within a partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from mastlake.dates import DEFAULT_RUN_DATE, parse_date
from mastlake.functions.numbers import null_safe_sum, or_zero
from mastlake.functions.text import record_key
from mastlake.operators.merge import upsert
from mastlake.plans.enrichment import (
    group_usage,
    promote_line_type,
    weight_by_cells,
    weight_by_offers,
)
from mastlake.plans.lookups import LOCATION_COLUMNS
from mastlake.plans.usage import is_session, valid_usage
from mastlake.sources.dataset import Dataset
from mastlake.sources.landing import land_delivery
from mastlake.sources.staging import Staging
from mastlake.sources.tables import Table
from mastlake.sources.warehouse import Warehouse

KPI_TABLE = "kpi_daily_subscriber"
KPI_SCHEMA = (
    "date string, servedimsi string, line_type string, vol_4g bigint, vol_5g bigint, "
    "record_key string, main_tp string, tariff_profile string, "
    "region string, wilaya string, commune string, longitude float, latitude float"
)
UNKNOWN_TARIFF = "UNKNOWN"

_USAGE_FEEDS = ("session", "slot")


def location_counts(
    usage: DataFrame, staging: Staging, keys: Sequence[str]
) -> DataFrame:
    """Return enriched row counts and volumes per key, feed and location."""
    grouped_usage = group_usage(usage, *keys).repartition(*keys)
    weighted = weight_by_offers(
        weight_by_cells(grouped_usage, staging.cells, *LOCATION_COLUMNS), staging.offers
    )
    return weighted.groupBy(*keys, "feed", *LOCATION_COLUMNS).agg(*_totals())


def feed_totals(locations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll `location_counts` up to one row per key and feed, with its most frequent `location`."""
    totals = locations.groupBy(*keys, "feed").agg(
        *_totals(), dominant_location().alias("location")
    )
    return split_volume_by_technology(totals)


def _totals() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("rows", "uplink", "downlink", "offer_5g_volume")
    ]
    return [*sums, representative_offer().alias("tariff")]


def representative_offer() -> Column:
    """Aggregate to the minimum tariff struct, so its three fields deterministically come from one offer."""
    return F.min("tariff")


def has_location() -> Column:
    """Check that a `location_counts` row has the SIM, offer and region needed to locate a subscriber."""
    return col("servedimsi").isNotNull() & (col("rows") > 0) & col("region").isNotNull()


def dominant_location() -> Column:
    """Aggregate to the top location by row count, not volume, breaking ties by ascending location."""
    return F.min(
        when(has_location(), struct((-col("rows")).alias("rarity"), *LOCATION_COLUMNS))
    )


def split_volume_by_technology(totals: DataFrame) -> DataFrame:
    """Add `vol_4g` and `vol_5g` before promotion: sessions are 5G, slots use the offer's line type."""
    volume = null_safe_sum("uplink", "downlink")
    vol_5g = when(is_session(), volume).otherwise(or_zero("offer_5g_volume"))
    return totals.withColumns({"vol_4g": volume - vol_5g, "vol_5g": vol_5g})


def reconcile_feeds(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot `feed_totals` into `session` and `slot` structs per key, null where a feed is absent.

    Usage with a null SIM cannot be matched across feeds. Its two totals would share one record key,
    so only the one with the higher 5G volume is kept, with 4G volume as the tiebreaker.
    """
    has_offer = (col("rows") > 0).alias("has_offer")
    feed_struct = struct(
        has_offer,
        "vol_5g",
        "vol_4g",
        "tariff",
        "location",
        "rows",
        "uplink",
        "downlink",
    )

    def deduplicate_null_sim(feed: str) -> Column:
        return when(
            col("servedimsi").isNotNull() | (col(feed) == greatest(*_USAGE_FEEDS)),
            col(feed),
        )

    feed_aggs = (
        F.max(when(col("feed") == feed, feed_struct)).alias(feed)
        for feed in _USAGE_FEEDS
    )
    return (
        totals.groupBy(*keys)
        .agg(*feed_aggs)
        .withColumns({feed: deduplicate_null_sim(feed) for feed in _USAGE_FEEDS})
    )


def subscriber_totals(
    usage: DataFrame, staging: Staging, keys: Sequence[str]
) -> DataFrame:
    """Aggregate `usage`, apply `reconcile_feeds` and add `vol_4g` and `vol_5g` after promotion.

    Keys with no matching offer for any of their usage are included, with `has_offer` false.
    """
    on_5g = col("session").isNotNull()
    promoted_volume = when(on_5g, col("slot.vol_4g"))
    return reconcile_feeds(
        feed_totals(location_counts(usage, staging, keys), keys), keys
    ).withColumns(
        {
            "on_5g": on_5g,
            "has_offer": greatest("session.has_offer", "slot.has_offer"),
            "vol_4g": or_zero("slot.vol_4g") - or_zero(promoted_volume),
            "vol_5g": null_safe_sum("session.vol_5g", "slot.vol_5g", promoted_volume),
        }
    )


def prefer_session(field: str, default: str | None = None) -> Column:
    """Return `field` from the session struct, falling back to the slot struct and then `default`."""
    return coalesce(f"session.{field}", f"slot.{field}", lit(default))


def build_kpi_rows(totals: DataFrame, day: Column) -> DataFrame:
    """Build KPI rows from `subscriber_totals`, preferring the session feed for each column independently."""
    slot_line_type = promote_line_type(
        col("slot.tariff.line_type"), expr("on_5g AND slot.has_offer")
    )
    return totals.filter("has_offer").select(
        day.alias("date"),
        "servedimsi",
        coalesce("session.tariff.line_type", slot_line_type).alias("line_type"),
        "vol_4g",
        "vol_5g",
        record_key(day, "servedimsi").alias("record_key"),
        prefer_session("tariff.main_tp", UNKNOWN_TARIFF).alias("main_tp"),
        prefer_session("tariff.tariff_profile", UNKNOWN_TARIFF).alias("tariff_profile"),
        *(prefer_session(f"location.{name}").alias(name) for name in LOCATION_COLUMNS),
    )


def daily_kpi(staging: Staging, run_date: date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Compute the KPI over all of `staging`, dated `run_date` regardless of the usage date."""
    day = lit(str(parse_date(run_date)))
    return build_kpi_rows(
        subscriber_totals(valid_usage(staging), staging, ["servedimsi"]), day
    )


def kpi_table(warehouse: Warehouse) -> Table:
    """Return the published KPI table: one row per `record_key`, partitioned by date."""
    return warehouse.table(KPI_TABLE, KPI_SCHEMA, partition_by="date")


def latest_kpi_date(warehouse: Warehouse) -> str | None:
    """Return the KPI table's latest partition date in the catalog, or None if there is none."""
    if not warehouse.has(KPI_TABLE):
        return None
    partitions = warehouse.sql(
        f"SHOW PARTITIONS {warehouse.name_of(KPI_TABLE)}"
    ).collect()
    return max(
        (partition.removeprefix("date=") for (partition,) in partitions), default=None
    )


def store_daily_kpi(
    warehouse: Warehouse, staging: Staging, run_date: date | str
) -> DataFrame:
    """Upsert the KPI of `staging` under `run_date` by `record_key` and return the stored table."""
    kpi_rows = daily_kpi(staging, run_date)
    table = kpi_table(warehouse)
    upsert(table, kpi_rows, ["record_key"], partitions=[str(run_date)])
    return table.read_registered()


def run_daily_kpi(warehouse: Warehouse, run_date: date | str) -> DataFrame:
    """Run the daily job: read the registered staging tables and store their KPI under `run_date`."""
    run_date = parse_date(run_date)
    return store_daily_kpi(warehouse, Staging.by_name(warehouse), run_date)


def run_batch_pipeline(
    source: object, run_date: date | str, warehouse: Warehouse
) -> DataFrame:
    """Ingest and stage the files in `source/<feed>/`, then run the daily job. Idempotent.

    A usage file is assigned only to the run date that first discovers it, and a lookup export replaces
    those from earlier dates; see `land_delivery`.
    """
    run_date = parse_date(run_date)
    return store_daily_kpi(
        warehouse, land_delivery(source, run_date, warehouse), run_date
    )


def warehouse_with_kpi(
    dataset: Dataset, run_date: date | str = DEFAULT_RUN_DATE
) -> Warehouse:
    """Run the daily job on `dataset` in a scratch warehouse and return the warehouse."""
    warehouse = Warehouse.scratch(dataset.spark)
    dataset.register_staging(warehouse)
    run_daily_kpi(warehouse, run_date)
    return warehouse


def kpi_daily_subscriber(
    spark: SparkSession, data_dir: str, run_date: date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build, store and return each subscriber's volumes, tariff and location for one run date."""
    return kpi_table(
        warehouse_with_kpi(Dataset(spark, data_dir), run_date)
    ).read_registered()
