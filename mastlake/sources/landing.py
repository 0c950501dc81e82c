"""Ingest source files into staging exactly once, even across failures and restarts."""

import re
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, when

from mastlake.schemas import CELLS, FEEDS, OFFERS, SESSION, SLOT
from mastlake.sources.files import (
    files_to_dataframe,
    copy_files,
    list_feed_files,
    read_lines,
)
from mastlake.sources.staging import Staging, bind_staging_table, stream_feed
from mastlake.sources.storage import StoragePath
from mastlake.sources.tables import Table
from mastlake.sources.warehouse import Warehouse

# A staging area holds the files that are analysed together.
DEFAULT_AREA = "main"
LANDING_LOG = "landed_files"

_LOG_SCHEMA = "feed string, file_name string, path string, run_no int, area string"
_DATED_AREA = re.compile(r"\d{4}-\d{2}-\d{2}")


def staging_folder(warehouse: Warehouse, area: str = DEFAULT_AREA) -> StoragePath:
    """Return the root folder of a staging area, which has one subfolder per feed."""
    return _areas_folder(warehouse) / area


def _areas_folder(warehouse: Warehouse) -> StoragePath:
    return warehouse.root / "staging"


def landing_log(warehouse: Warehouse) -> Table:
    """Open the landing log: one row per landed file, with its source path, run number and staging area."""
    return warehouse.table(LANDING_LOG, _LOG_SCHEMA, "area")


def land_files(
    source: object,
    warehouse: Warehouse,
    area: str = DEFAULT_AREA,
    other_areas: Collection[str] = (),
) -> int:
    """Copy new files from each `source/<feed>/` to staging and return the run number.

    A file is skipped if `area` already has the same feed and file name, or any of `other_areas` has the
    same source path. Files are logged before they are copied, so no other area can ingest them after a
    failure. Each run first completes any pending copies from the previous run.
    """
    spark = warehouse.spark
    log = landing_log(warehouse)

    def copy_latest_run_files() -> None:
        target_folder = concat_ws("/", lit(str(_areas_folder(warehouse))), "area")
        copy_files(log.read().filter(col("run_no") == log.version), target_folder)

    if log.version:
        copy_latest_run_files()
    landed_df = log.read([area])
    new_files_df = (
        files_to_dataframe(spark, list_feed_files(StoragePath(spark, source)))
        .join(landed_df, ["feed", "file_name"], "left_anti")
        .join(log.read(other_areas), "path", "left_anti")
        .withColumns({"run_no": lit(log.version + 1), "area": lit(area)})
    )
    log.replace(landed_df.unionByName(new_files_df).hint("rebalance"), [area])
    copy_latest_run_files()
    return log.version


def stage_landed_files(
    warehouse: Warehouse,
    area: str = DEFAULT_AREA,
    area_by_feed: Mapping[str, str] | None = None,
) -> Staging:
    """Register and return the four staging tables for `area`. `area_by_feed` overrides the area per feed."""
    folders = (
        staging_folder(warehouse, (area_by_feed or {}).get(feed.name, area)) / feed.name
        for feed in FEEDS
    )
    return Staging(
        *(
            bind_staging_table(warehouse, feed, folder)
            for feed, folder in zip(FEEDS, folders)
        )
    )


def land_delivery(source: object, run_date: date, warehouse: Warehouse) -> Staging:
    """Land files not ingested for another run date, and stage them with the latest export of each lookup.

    `source` may be a fixed folder or a new one each day. Once a later date has ingested files from it,
    rerunning this date lands nothing new, because files that arrived since belong to subsequent dates.
    """
    area = str(run_date)
    dated_areas = list(filter(_DATED_AREA.fullmatch, _areas_folder(warehouse).names()))
    staging_folder(warehouse, area).make_folder()
    later_areas = [other_area for other_area in dated_areas if other_area > area]
    is_from_source = col("path").startswith(
        f"{StoragePath(warehouse.spark, source).qualified()}/"
    )
    if (
        not later_areas
        or landing_log(warehouse).read(later_areas).filter(is_from_source).isEmpty()
    ):
        land_files(source, warehouse, area, dated_areas)
    return stage_landed_files(
        warehouse, area, _lookup_areas(warehouse, area, dated_areas)
    )


def _lookup_areas(
    warehouse: Warehouse, area: str, dated_areas: list[str]
) -> dict[str, str]:
    """Map each lookup feed missing from `area` to the latest earlier area that has it, pinned on first run."""

    def has_files(day: str, feed: str) -> bool:
        return bool((staging_folder(warehouse, day) / feed).names())

    lookups_file = staging_folder(warehouse, area) / "_lookups.json"
    if not lookups_file.exists():
        prior_days = [day for day in reversed(dated_areas) if day < area]
        feeds = OFFERS.name, CELLS.name
        lookups_file.create_json(
            {
                feed: next((d for d in prior_days if has_files(d, feed)), area)
                for feed in feeds
            }
        )
    return {
        feed: day
        for feed, day in lookups_file.read_json().items()
        if not has_files(area, feed)
    }


def stream_landed_files(warehouse: Warehouse, area: str = DEFAULT_AREA) -> Staging:
    """Return the usage feeds of `area` as streams that pick up new files, with the lookups landed so far."""
    folder = staging_folder(warehouse, area)
    session_df, slot_df = (
        stream_feed(feed, folder / feed.name) for feed in (SESSION, SLOT)
    )
    return stage_landed_files(warehouse, area)._replace(
        session=session_df, slot=slot_df
    )


def landed_file_report(warehouse: Warehouse, area: str = DEFAULT_AREA) -> DataFrame:
    """Return the run number, line count, character count and first line of each staged file.
    Everything except the run number is computed from the staged copies."""
    file_stats_df = (
        read_lines(
            warehouse.spark, [str(staging_folder(warehouse, area).make_folder())]
        )
        .groupBy(
            "feed",
            "file_name",
            when(col("is_first"), col("line_text")).alias("first_line"),
        )
        .agg(count("*").alias("lines"), F.sum(length("line_text")).alias("chars"))
        .groupBy("feed", "file_name")
        .agg(F.sum("lines"), F.sum("chars"), F.max("first_line"))
        .toDF("feed", "file_name", "line_count", "char_count", "first_line")
    )
    return file_stats_df.join(
        landing_log(warehouse).read([area]), ["feed", "file_name"], "left"
    ).select("feed", "file_name", "run_no", "line_count", "char_count", "first_line")
