"""Offer and cell lookup tables in three forms: all versions, latest version and point-in-time.

Both tables hold multiple dated versions of some ids. The KPI joins to every version, so a duplicate id
multiplies its volume. The analyses use the latest version per id, or the one valid on a given day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from mastlake.functions.numbers import lenient_float, plain_decimal
from mastlake.functions.text import empty_to_null, strip_quotes
from mastlake.functions.times import exact_date
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.operators.ranking import latest_per_key
from mastlake.plans.usage import usage_records
from mastlake.schemas import CELLS
from mastlake.sources.dataset import Dataset
from mastlake.sources.scratch import materialize

TARIFF_COLUMNS = ("line_type", "main_tp", "tariff_profile")
ADMIN_AREA_COLUMNS = ("region", "wilaya", "commune")
LOCATION_COLUMNS = (*ADMIN_AREA_COLUMNS, "longitude", "latitude")

# Line types eligible for slot traffic. Session traffic is eligible under any line type.
SLOT_LINE_TYPES = ("3G", "4G", "5G")

# Id column values that identify header rows embedded in each table's data.
OFFER_HEADER_ID = "OFR_ID"
CELL_HEADER_ID = "ID"


def _unquoted_offers(offers: DataFrame, *extra_columns: str) -> DataFrame:
    return offers.select(
        *(
            strip_quotes(name).alias(name)
            for name in ("ofr_id", *TARIFF_COLUMNS, *extra_columns)
        )
    )


def _valid_offers(offers: DataFrame, *extra_columns: str) -> DataFrame:
    return _unquoted_offers(offers, *extra_columns).filter(
        ~col("ofr_id").isin("", OFFER_HEADER_ID)
    )


def offer_lookup(offers: DataFrame) -> DataFrame:
    """Return the unquoted `offering_id` and tariff of every offer row with a valid id."""
    return _valid_offers(offers).withColumnRenamed("ofr_id", "offering_id")


def offers_by_feed(offers: DataFrame) -> DataFrame:
    """Explode `offer_lookup` into one row for each `feed` the offer is eligible for."""
    is_slot_eligible = col("line_type").isin(*SLOT_LINE_TYPES)
    feeds = when(is_slot_eligible, lit(["session", "slot"])).otherwise(lit(["session"]))
    return offer_lookup(offers).withColumn("feed", explode(feeds))


def cell_lookup(cells: DataFrame) -> DataFrame:
    """Return the `cell_id` and location of every cell row. The source stores latitude in `altitude`."""
    return cells.filter(col("id") != CELL_HEADER_ID).select(
        col("id").alias("cell_id"),
        *ADMIN_AREA_COLUMNS,
        lenient_float(col("longitude")).alias("longitude"),
        lenient_float(col("altitude")).alias("latitude"),
    )


def latest_offer_versions(offers: DataFrame) -> DataFrame:
    """Return the latest version of each offer by start date, even if it is expired or deleted."""
    version = struct("start_date", *TARIFF_COLUMNS, "record_deleted_flag")
    return (
        _valid_offers(offers, "start_date", "record_deleted_flag")
        .groupBy("ofr_id")
        .agg(F.max(version).alias("version"), count("*").alias("source_rows"))
        .select(
            "ofr_id",
            *(f"version.{name}" for name in TARIFF_COLUMNS),
            col("version.record_deleted_flag").eqNullSafe("1").alias("is_deleted"),
            "source_rows",
        )
    )


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from the versioned offer table and deduplicate it to one row per offer."""
    return latest_offer_versions(Dataset(spark, data_dir).table("offers"))


def latest_cell_versions(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell by start date. Coordinates are null unless both are valid."""
    order_columns = list(dict.fromkeys(["start_date", "update_dttm", *CELLS.columns]))
    longitude = plain_decimal(col("longitude"))
    latitude = plain_decimal(col("altitude"))
    has_valid_coordinates = longitude.between(-180, 180) & latitude.between(-90, 90)
    valid_cells = cells.filter(~col("id").isin("", CELL_HEADER_ID))
    return latest_per_key(valid_cells, ["id"], order_columns).select(
        col("id").alias("cell_id"),
        col("cell_site_id").alias("site_id"),
        "technologie",
        *ADMIN_AREA_COLUMNS,
        "start_date",
        when(has_valid_coordinates, longitude).alias("longitude"),
        when(has_valid_coordinates, latitude).alias("latitude"),
    )


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the versioned cell table to one row per cell, so joins to usage do not fan out."""
    return latest_cell_versions(Dataset(spark, data_dir).table("cell_sites"))


def is_5g_cell() -> Column:
    return col("technologie").eqNullSafe("5G")


def with_5g_site_flag(cells: DataFrame) -> DataFrame:
    """Add `on_5g_site`: whether the cell has a site and any cell of that site is 5G."""
    site_has_5g = bool_or(is_5g_cell()).over(Window.partitionBy("site_id"))
    return cells.withColumn("on_5g_site", col("site_id").isNotNull() & site_has_5g)


def site_launch_days(cells: DataFrame) -> DataFrame:
    """Return each cell with its site and the `launch_day` of the site's first 5G cell, null if none."""
    launch_day = F.min(when(is_5g_cell(), exact_date(col("start_date"))))
    return cells.dropna(subset="site_id").select(
        "cell_id",
        "site_id",
        launch_day.over(Window.partitionBy("site_id")).alias("launch_day"),
    )


def with_cell(df: DataFrame, cells: DataFrame, *columns: str) -> DataFrame:
    """Left-join `columns` from a lookup with one row per `cell_id`; unmatched rows get nulls."""
    return df.join(
        broadcast_if_small(cells.select("cell_id", *columns)), "cell_id", "left"
    )


def with_valid_versions(
    records: DataFrame, offers: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join the tariff and cell as of each record's usage date, without dropping or duplicating rows.

    Versions are resolved once per distinct id and usage date, so the records need only two equi-joins.
    """
    ids = expr(
        "stack(2, 'offering_id', offering_id, 'cell_id', cell_id) AS (lookup, id)"
    )
    lookup_keys = materialize(records.select(ids, "usage_day").distinct())
    offer_versions = (
        _unquoted_offers(offers, "start_date", "end_date", "record_deleted_flag")
        .filter(~col("record_deleted_flag").eqNullSafe("1"))
        .withColumnRenamed("ofr_id", "id")
    )
    for join_key, versions, columns in (
        ("offering_id", offer_versions, TARIFF_COLUMNS),
        ("cell_id", cells, ("technologie", *ADMIN_AREA_COLUMNS)),
    ):
        valid_versions = _version_per_day(
            lookup_keys.filter(col("lookup") == join_key), versions, columns
        )
        lookup = materialize_lookup(valid_versions.withColumnRenamed("id", join_key))
        records = records.join(lookup, [join_key, "usage_day"], "left")
    return records


def _version_per_day(
    lookup_keys: DataFrame, versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each (id, usage_day), return `columns` from the valid version with the latest start date."""
    day = col("usage_day").cast("string")
    valid_from, valid_to = (
        coalesce(empty_to_null(bound), day) for bound in ("start_date", "end_date")
    )
    return (
        lookup_keys.join(
            broadcast_if_small(
                versions.select("id", "start_date", "end_date", *columns)
            ),
            "id",
        )
        .filter(day.between(valid_from, valid_to))
        .groupBy("id", "usage_day")
        .agg(F.max(struct("start_date", *columns)).alias("version"))
        .select("id", "usage_day", *(f"version.{name}" for name in columns))
    )


def usage_as_of_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage record with the offer and cell versions valid on its usage date."""
    dataset = Dataset(spark, data_dir)
    records = usage_records(spark, data_dir)
    usage_columns = (
        "feed",
        "servedimsi",
        "usage_ts",
        "offering_id",
        "cell_id",
        "volume",
    )
    enriched = with_valid_versions(
        records, dataset.table("offers"), dataset.table("cell_sites")
    )
    return enriched.select(
        *usage_columns, *TARIFF_COLUMNS, "technologie", *ADMIN_AREA_COLUMNS
    )
