"""KPI table maintenance: backfills, reruns, late-arriving records, compaction and roll-ups."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    mode,
    pmod,
    substring,
    when,
    xxhash64,
)

from mastlake.dates import DEFAULT_CUTOFF, DEFAULT_RUN_DATE, parse_date
from mastlake.functions.times import week_start
from mastlake.operators.merge import repartition_for_write, upsert
from mastlake.plans.kpi import (
    build_kpi_rows,
    kpi_table,
    store_daily_kpi,
    subscriber_totals,
)
from mastlake.plans.usage import valid_usage
from mastlake.schemas import SESSION, SLOT, USAGE_TIME
from mastlake.sources.dataset import Dataset
from mastlake.sources.scratch import materialize
from mastlake.sources.staging import Staging
from mastlake.sources.warehouse import Warehouse

DAY_AND_SIM = ("date", "servedimsi")


def with_usage_date(staging: Staging) -> DataFrame:
    """Return valid usage with its usage date as `date`, dropping records with a null timestamp."""
    day = col("usage_ts").cast("date").cast("string")
    return (
        valid_usage(staging).filter(col("usage_ts").isNotNull()).withColumn("date", day)
    )


def kpi_by_day(staging: Staging, days: Collection[str] | None = None) -> DataFrame:
    """Compute the KPI per usage date in a single pass, optionally limited to `days`."""
    if days is not None:
        session_filter, slot_filter = (
            _starts_with_day(USAGE_TIME[feed.name], days) for feed in (SESSION, SLOT)
        )
        staging = staging._replace(
            session=staging.session.filter(session_filter),
            slot=staging.slot.filter(slot_filter),
        )
    return build_kpi_rows(
        subscriber_totals(with_usage_date(staging), staging, DAY_AND_SIM), col("date")
    )


def _starts_with_day(ts_column: str, days: Collection[str]) -> Column:
    """Match raw timestamp strings by date prefix. The range filter enables Parquet predicate pushdown."""
    if not days:
        return lit(False)
    return col(ts_column).between(min(days), f"{max(days)}~") & substring(
        ts_column, 1, 10
    ).isin(list(days))


def backfill_kpi(warehouse: Warehouse, staging: Staging) -> DataFrame:
    """Upsert the KPI for every usage date in `staging` and return the stored table."""
    table = kpi_table(warehouse)
    upsert(table, kpi_by_day(staging), ["record_key"])
    return table.read_registered()


def kpi_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the KPI history: one row per usage date and subscriber."""
    return backfill_kpi(Warehouse.scratch(spark), Dataset(spark, data_dir).staging())


def arrived_before(cutoff: date | str) -> Column:
    """Check whether a raw record's file arrived before `cutoff`; false if the arrival date is null."""
    arrival_date = col("file_arriving_date")
    return arrival_date.isNotNull() & (arrival_date < str(parse_date(cutoff)))


def kpi_rerun_upsert(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    cutoff: date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the KPI table after two daily runs on deliveries before `cutoff` and a rerun of the second
    date on the remaining deliveries. The rerun upserts its subscribers and leaves other rows unchanged.
    """
    staging = Dataset(spark, data_dir).staging()
    before_cutoff = staging.where_usage(arrived_before(cutoff))
    warehouse = Warehouse.scratch(spark)
    store_daily_kpi(warehouse, before_cutoff, parse_date(run_date) - timedelta(days=1))
    store_daily_kpi(warehouse, before_cutoff, run_date)
    return store_daily_kpi(
        warehouse, staging.where_usage(~arrived_before(cutoff)), run_date
    )


def restate_kpi(
    warehouse: Warehouse, staging: Staging, arrived_since: date | str
) -> DataFrame:
    """Rebuild the backfilled date partitions affected by records delivered on or after `arrived_since`.

    Whole partitions are rebuilt because a late session record can promote already published slot
    volume to 5G. Returns the rows that are new or whose volumes changed, with the old volumes.
    """
    table = kpi_table(warehouse)
    affected_days = table.partitions_of(
        with_usage_date(staging.where_usage(~arrived_before(arrived_since)))
    )
    rebuilt = materialize(kpi_by_day(staging, affected_days))
    published = table.read(affected_days).selectExpr(
        "record_key", "vol_4g AS old_vol_4g", "vol_5g AS old_vol_5g"
    )
    changes = materialize(
        rebuilt.join(published, "record_key", "left")
        .filter("NOT (vol_4g <=> old_vol_4g AND vol_5g <=> old_vol_5g)")
        .select(
            "record_key", *DAY_AND_SIM, "old_vol_4g", "old_vol_5g", "vol_4g", "vol_5g"
        )
    )
    table.replace(repartition_for_write(table, rebuilt), affected_days)
    return changes


def kpi_late_restatement(
    spark: SparkSession, data_dir: str, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the changes that deliveries on or after `cutoff` make to earlier KPI dates."""
    staging = Dataset(spark, data_dir).staging()
    warehouse = Warehouse.scratch(spark)
    backfill_kpi(warehouse, staging.where_usage(arrived_before(cutoff)))
    return restate_kpi(warehouse, staging, cutoff).filter(col("date") < str(cutoff))


def compact_kpi(
    warehouse: Warehouse, max_files: int, dates: Collection[str] | None = None
) -> None:
    """Compact `dates` (default: all) into at most `max_files` files each, sorted by subscriber.

    The old files stay in use until the new ones are complete, so an interrupted run loses no data.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    table = kpi_table(warehouse)
    bucket = pmod(xxhash64("servedimsi"), lit(max_files))
    sorted_rows = (
        table.read(dates).repartition("date", bucket).sortWithinPartitions(*DAY_AND_SIM)
    )
    table.replace(sorted_rows, dates)


def kpi_file_layout(
    warehouse: Warehouse, dates: Collection[str] | None = None
) -> DataFrame:
    """Report totals, file count and whether every file is sorted by subscriber for `dates` (default: all)."""
    rows = warehouse.spark.table(kpi_table(warehouse).name).select(
        *DAY_AND_SIM, "vol_4g", "vol_5g", "_metadata.file_name", "_metadata.row_index"
    )
    if dates is not None:
        rows = rows.filter(col("date").isin(list(dates)))
    # Self-join to the previous row: unlike a per-file window, this distributes a large file across tasks.
    previous = rows.selectExpr(
        "date", "file_name", "row_index + 1 AS row_index", "servedimsi AS previous"
    )
    in_order = coalesce(col("previous") <= col("servedimsi"), col("previous").isNull())
    return (
        rows.join(previous, ["date", "file_name", "row_index"], "left")
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            F.sum("vol_4g").alias("vol_4g"),
            F.sum("vol_5g").alias("vol_5g"),
            count_if(col("row_index") == 0).cast("int").alias("file_count"),
            bool_and(in_order).alias("is_sorted"),
        )
    )


def weekly_kpi(history: DataFrame) -> DataFrame:
    """Aggregate daily KPI rows by subscriber and week, with the week-over-week volume change."""
    week_window = Window.partitionBy("servedimsi").orderBy("week_start")
    volume = col("vol_4g") + col("vol_5g")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    return (
        history.filter(col("servedimsi").isNotNull())
        .repartition("servedimsi")
        .groupBy(week_start(col("date").cast("date")).alias("week_start"), "servedimsi")
        .agg(
            count("*").cast("int").alias("active_days"),
            count_if(col("vol_5g") > 0).cast("int").alias("days_5g"),
            F.sum("vol_4g").alias("vol_4g"),
            F.sum("vol_5g").alias("vol_5g"),
            mode("wilaya", deterministic=True).alias("wilaya"),
        )
        .withColumn(
            "volume_change",
            when(is_consecutive_week, volume - lag(volume).over(week_window)),
        )
    )


def kpi_weekly_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's weekly volumes, active days, most frequent province and volume change."""
    return weekly_kpi(kpi_by_day(Dataset(spark, data_dir).staging()))
