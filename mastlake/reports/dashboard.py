"""Dashboard datasets built with Spark SQL on the registered KPI and party tables.

KPI queries scan only the files for `day` when it is given, and cover all dates otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from mastlake.plans.kpi import warehouse_with_kpi
from mastlake.plans.usage import subscriber_phones, usage_records
from mastlake.sources.dataset import Dataset
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.party import load_and_sync

_VOLUME_BY_REGION = """
    SELECT region, sum(vol_5g) AS vol_5g, try_divide(sum(vol_5g), sum(sum(vol_5g)) OVER ()) AS share
    FROM {db}.kpi_daily_subscriber
    WHERE :day IS NULL OR date = :day
    GROUP BY region
"""

_PROVINCES_BY_SUBSCRIBERS = """
    SELECT row_number() OVER (ORDER BY subscribers DESC, wilaya) AS position, wilaya, subscribers
    FROM (
        SELECT wilaya, count(DISTINCT servedimsi) AS subscribers
        FROM {db}.kpi_daily_subscriber
        WHERE wilaya IS NOT NULL AND servedimsi IS NOT NULL AND (:day IS NULL OR date = :day)
        GROUP BY wilaya
        ORDER BY subscribers DESC, wilaya
        LIMIT :count
    )
"""

_PROVINCES_BY_PARTIES = """
    SELECT row_number() OVER (ORDER BY parties DESC, wilaya) AS position, wilaya, parties
    FROM (
        SELECT wilaya, count(DISTINCT id) AS parties
        FROM {db}.party
        WHERE wilaya IS NOT NULL AND id IS NOT NULL
        GROUP BY wilaya
        ORDER BY parties DESC, wilaya
        LIMIT :count
    )
"""

_VOLUME_BY_SEGMENT = """
    WITH customers AS (
        SELECT right(regexp_replace(msisdn, '[^0-9]', ''), 9) AS phone,
               min_by(
                   segmentation_category,
                   struct(id IS NULL, id, segmentation_category IS NULL, segmentation_category)
               ) AS segmentation_category
        FROM {db}.party
        GROUP BY phone
    ),
    -- Totalled first, so that a number shared by many SIMs is one row in the join.
    numbers AS (
        SELECT phone,
               count(*) AS subscribers,
               count_if(vol_5g > 0) AS subscribers_5g,
               sum(vol_4g) AS vol_4g,
               sum(vol_5g) AS vol_5g
        FROM {db}.kpi_daily_subscriber
        LEFT JOIN {db}.subscriber_phones USING (servedimsi)
        WHERE servedimsi IS NOT NULL AND (:day IS NULL OR date = :day)
        GROUP BY phone
    )
    SELECT customers.phone IS NOT NULL AS matched,
           segmentation_category,
           sum(subscribers) AS subscribers,
           sum(subscribers_5g) AS subscribers_5g,
           sum(vol_4g) AS vol_4g,
           sum(vol_5g) AS vol_5g
    FROM numbers
    LEFT JOIN customers ON customers.phone = numbers.phone
    GROUP BY ALL
"""


def volume_by_region(warehouse: Warehouse, day: str | None = None) -> DataFrame:
    """Return 5G volume and share per region, keeping the null region so totals reconcile with the table."""
    return warehouse.sql(_VOLUME_BY_REGION, day=day)


def regional_5g_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5G volume by region from the stored KPI table."""
    return volume_by_region(warehouse_with_kpi(Dataset(spark, data_dir)))


def provinces_by_subscribers(
    warehouse: Warehouse, day: str | None = None, count: int = 15
) -> DataFrame:
    """Return the top `count` provinces by distinct subscribers, breaking ties by name."""
    return warehouse.sql(_PROVINCES_BY_SUBSCRIBERS, day=day, count=count)


def provinces_by_parties(warehouse: Warehouse, count: int = 15) -> DataFrame:
    """Return the top `count` provinces by distinct customers, breaking ties by name."""
    return warehouse.sql(_PROVINCES_BY_PARTIES, count=count)


def top_wilayas_by_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 15 provinces by subscriber count in the stored KPI table."""
    return provinces_by_subscribers(warehouse_with_kpi(Dataset(spark, data_dir)))


def top_wilayas_by_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 15 provinces by customer count after applying streamed changes.

    Batch-loaded rows use the province name and streamed rows its postal prefix, so they are counted separately.
    """
    return provinces_by_parties(
        load_and_sync(Dataset(spark, data_dir), Warehouse.scratch(spark))
    )


def store_subscriber_phones(warehouse: Warehouse, usage_df: DataFrame) -> None:
    """Store each SIM's most frequent phone number, the only join key between the KPI and party tables."""
    warehouse.table("subscriber_phones", "servedimsi string, phone string").replace(
        subscriber_phones(usage_df)
    )


def volume_by_segment(warehouse: Warehouse, day: str | None = None) -> DataFrame:
    """Return KPI totals by customer segment. A shared phone number maps to the customer with the smallest id."""
    return warehouse.sql(_VOLUME_BY_SEGMENT, day=day)


def kpi_by_party_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4G and 5G volume by customer segment, joining the KPI and party tables on phone number."""
    dataset = Dataset(spark, data_dir)
    warehouse = load_and_sync(dataset, warehouse_with_kpi(dataset))
    store_subscriber_phones(warehouse, usage_records(spark, data_dir))
    return volume_by_segment(warehouse)
