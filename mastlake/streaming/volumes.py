"""Aggregate streaming traffic by subscriber and day, and by region and one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from mastlake.operators.merge import append_rows, upsert
from mastlake.plans.enrichment import group_usage, weight_by_cells, weight_by_offers
from mastlake.plans.kpi import split_volume_by_technology
from mastlake.plans.kpi_history import DAY_AND_SIM, with_usage_date
from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import is_session, typed_records, valid_sessions
from mastlake.sources.dataset import Dataset
from mastlake.sources.staging import Staging
from mastlake.sources.tables import Batch, Table
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.runner import DEFAULT_TRIGGER, DRAIN, for_each_batch

KPI_VOLUMES_TABLE = "kpi_volumes"
REGION_TRAFFIC_TABLE = "region_traffic"

_VOLUMES_SCHEMA = "date string, servedimsi string, vol_4g bigint, vol_5g bigint, on_5g boolean, has_offer boolean"
_TRAFFIC_SCHEMA = "window_start timestamp_ntz, region string, records bigint, uplink bigint, downlink bigint, day date"
_WINDOW_KEY = ("window_start", "region")

# Merge partial sums per day and SIM. If any row is `on_5g`, all 4G volume is reclassified as 5G.
_VOLUME_AGG_EXPRS = (
    "if(bool_or(on_5g), 0, sum(vol_4g)) AS vol_4g",
    "sum(vol_5g) + if(bool_or(on_5g), sum(vol_4g), 0) AS vol_5g",
)


def volumes_table(warehouse: Warehouse) -> Table:
    """Return the state table of per-batch partial sums and create the `kpi_volumes` view that merges them.

    A session record with an unknown offer adds no volume but still reclassifies that day's slot
    traffic as 5G, so the table retains these subscribers and the view filters them out.
    """
    table = warehouse.table(f"{KPI_VOLUMES_TABLE}_state", _VOLUMES_SCHEMA, "date")
    warehouse.create_view(
        KPI_VOLUMES_TABLE,
        f"SELECT date, servedimsi, {', '.join(_VOLUME_AGG_EXPRS)} FROM {table.name} "
        "GROUP BY date, servedimsi HAVING bool_or(has_offer)",
    )
    return table


def traffic_table(warehouse: Warehouse) -> Table:
    """Return the table of 5G traffic per window and region, partitioned by window start date."""
    return warehouse.table(REGION_TRAFFIC_TABLE, _TRAFFIC_SCHEMA, "day")


def sync_kpi_volumes(
    staging: Staging,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Incrementally update `kpi_volumes` from both `staging` usage feeds to match the daily KPI volumes."""
    table = volumes_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        grouped_usage = weight_by_cells(
            group_usage(batch_df, *DAY_AND_SIM), staging.cells
        )
        volumes = split_volume_by_technology(
            weight_by_offers(grouped_usage, staging.offers)
        ).withColumns({"on_5g": is_session(), "has_offer": col("rows") > 0})
        append_rows(
            table, _aggregate_volumes(volumes), "servedimsi", _aggregate_volumes, batch
        )

    usage = with_usage_date(staging).filter(col("servedimsi").isNotNull())
    usage = usage.select(
        *DAY_AND_SIM, "feed", "offering_id", "cell_id", "uplink", "downlink"
    )
    return for_each_batch(usage, process_batch, checkpoint, trigger)


def _aggregate_volumes(rows: DataFrame) -> DataFrame:
    flag_exprs = (bool_or(name).alias(name) for name in ("on_5g", "has_offer"))
    return rows.groupBy(*DAY_AND_SIM).agg(*map(expr, _VOLUME_AGG_EXPRS), *flag_exprs)


def stream_kpi_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's daily 4G and 5G volume after draining both usage streams."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    sync_kpi_volumes(
        dataset.streaming_staging(),
        warehouse,
        warehouse.checkpoint(KPI_VOLUMES_TABLE),
        DRAIN,
    )
    return warehouse.read(KPI_VOLUMES_TABLE)


def sync_region_traffic(
    sessions: DataFrame,
    cells: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert 5G traffic into `region_traffic` using one-hour windows that slide every 15 minutes.

    `cells` must have one row per cell. Records are pre-aggregated into 15-minute buckets before each
    bucket is expanded into its four sliding windows.
    """
    table = traffic_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        tumbling_window = window("usage_ts", "15 minutes")
        buckets = _aggregate_traffic(
            with_cell(batch_df, cells, "region").withColumn(
                "window_start", tumbling_window.start
            )
        )
        sliding_window = window("window_start", "1 hour", "15 minutes")
        window_totals = _aggregate_traffic(
            buckets.withColumn("window_start", sliding_window.start)
        )
        upsert(table, window_totals, _WINDOW_KEY, _aggregate_traffic, batch)

    records = typed_records(valid_sessions(sessions)).select(
        "usage_ts", "cell_id", lit(1).alias("records"), "uplink", "downlink"
    )
    return for_each_batch(records, process_batch, checkpoint, trigger)


def _aggregate_traffic(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("records", "uplink", "downlink"))
    return (
        rows.groupBy(*_WINDOW_KEY)
        .agg(*sum_exprs)
        .withColumn("day", col("window_start").cast("date"))
    )


def stream_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chart's 5G traffic by region and one-hour sliding window after draining the stream."""
    warehouse = Warehouse.scratch(spark)
    sessions = Dataset(spark, data_dir).stream("session_usage")
    cells = current_cells(spark, data_dir)
    sync_region_traffic(
        sessions, cells, warehouse, warehouse.checkpoint(REGION_TRAFFIC_TABLE), DRAIN
    )
    return warehouse.read(REGION_TRAFFIC_TABLE).drop("day")
