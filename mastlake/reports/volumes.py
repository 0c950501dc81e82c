"""Traffic volume reports: breakdowns, rankings and samples of the daily KPI."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    floor,
    grouping_id,
    lit,
    try_divide,
    when,
    xxhash64,
)

from mastlake.functions.numbers import null_safe_sum, sum_where
from mastlake.operators.ranking import number_rows, top_per_key
from mastlake.plans.enrichment import usage_by_tariff
from mastlake.plans.kpi import UNKNOWN_TARIFF, daily_kpi
from mastlake.plans.lookups import ADMIN_AREA_COLUMNS, TARIFF_COLUMNS
from mastlake.plans.usage import is_session
from mastlake.sources.dataset import Dataset
from mastlake.sources.scratch import materialize
from mastlake.sources.staging import Staging


def _load_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_kpi(Dataset(spark, data_dir).staging())


def _subscriber_volumes(kpi: DataFrame) -> DataFrame:
    return kpi.dropna(subset="servedimsi").withColumn(
        "volume", col("vol_4g") + col("vol_5g")
    )


def _volume_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("vol_4g", "vol_5g")]


def geo_rollup(kpi: DataFrame) -> DataFrame:
    """Roll up by commune, province, region and country; `geo_level` distinguishes subtotals from nulls."""
    level = element_at(
        lit(["commune", "wilaya", "region", "total"]), bit_count(grouping_id()) + 1
    )
    return (
        kpi.rollup(*ADMIN_AREA_COLUMNS)
        .agg(
            level.alias("geo_level"),
            F.count("servedimsi").alias("subscribers"),
            F.count(when(col("vol_5g") > 0, col("servedimsi"))).alias("subscribers_5g"),
            *_volume_sums(),
        )
        .select(
            "geo_level",
            *ADMIN_AREA_COLUMNS,
            "subscribers",
            "subscribers_5g",
            "vol_4g",
            "vol_5g",
        )
        .withColumn("share_5g", try_divide("vol_5g", col("vol_4g") + col("vol_5g")))
    )


def kpi_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers and 4G/5G volume for the dashboard's country-to-commune drill-down."""
    return geo_rollup(_load_kpi(spark, data_dir))


def tariff_cube(staging: Staging) -> DataFrame:
    """Build a cube of volumes and distinct subscribers over line type, tariff family and profile.

    Each record is attributed to its own offer, whereas a KPI row shows only one tariff.
    """
    counts_as_5g = is_session() | (col("line_type") == "5G")
    volume = null_safe_sum("uplink", "downlink")
    return (
        usage_by_tariff(staging)
        .fillna(UNKNOWN_TARIFF, TARIFF_COLUMNS)
        .groupBy("servedimsi", *TARIFF_COLUMNS)
        .agg(
            sum_where(~counts_as_5g, volume).alias("vol_4g"),
            sum_where(counts_as_5g, volume).alias("vol_5g"),
        )
        .cube(*TARIFF_COLUMNS)
        .agg(count_distinct("servedimsi").alias("subscribers"), *_volume_sums())
    )


def tariff_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4G/5G volume and subscribers for every combination of the three tariff columns."""
    return tariff_cube(Dataset(spark, data_dir).staging())


def map_grid(kpi: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)) -> DataFrame:
    """Bin KPI rows with valid coordinates into a grid at each zoom level, given in squares per degree."""

    def to_grid_index(coord_col: str) -> Column:
        return floor(col(coord_col).cast("double") * col("squares_per_degree")).cast(
            "int"
        )

    return (
        kpi.filter(
            col("longitude").between(-180, 180) & col("latitude").between(-90, 90)
        )
        .withColumn("squares_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(
            {"grid_x": to_grid_index("longitude"), "grid_y": to_grid_index("latitude")}
        )
        .groupBy("squares_per_degree", "grid_x", "grid_y")
        .agg(
            F.count("*").alias("subscribers"),
            count_if(col("vol_5g") > 0).alias("subscribers_5g"),
            *_volume_sums(),
        )
    )


def traffic_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers and volume per grid square at three zoom levels, for a 5G heat map."""
    return map_grid(_load_kpi(spark, data_dir))


def heaviest_subscribers(kpi: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` subscribers by volume per province, with their share of its total."""
    volumes_df = _subscriber_volumes(kpi).dropna(subset="wilaya")
    volumes_df = materialize(
        volumes_df.select("wilaya", "servedimsi", "volume", "vol_5g")
    )
    totals_df = volumes_df.groupBy("wilaya").agg(F.sum("volume").alias("total"))
    share = try_divide("volume", "total").alias("share")
    return (
        top_per_key(volumes_df, ["wilaya"], [desc("volume"), "servedimsi"], count)
        .join(totals_df, "wilaya")
        .select("wilaya", "position", "servedimsi", "volume", "vol_5g", share)
    )


def top_subscribers_per_wilaya(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each province's top ten subscribers by volume and their share of its traffic."""
    return heaviest_subscribers(_load_kpi(spark, data_dir))


def concentration_bands(kpi: DataFrame) -> DataFrame:
    """Bucket subscribers into exact percentile bands by descending volume and aggregate each band."""
    volumes_df = _subscriber_volumes(kpi).select("servedimsi", "volume", "vol_5g")
    cumulative_volume = F.sum("volume").over(Window.orderBy("band"))
    total_volume = F.sum("volume").over(Window.partitionBy())
    return (
        number_rows(volumes_df, [], [desc("volume"), "servedimsi"])
        .groupBy(expr("int(1 + 100 * (row_no - 1) DIV group_rows)").alias("band"))
        .agg(
            F.count("*").alias("subscribers"),
            F.sum("volume").alias("volume"),
            F.sum("vol_5g").alias("vol_5g"),
            F.min("volume").alias("min_volume"),
        )
        .withColumn("cumulative_share", try_divide(cumulative_volume, total_volume))
    )


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic volume per subscriber percentile, starting with the top 1%."""
    return concentration_bands(_load_kpi(spark, data_dir))


def draw_panel(kpi: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Draw an exact stratified sample by region and 5G use, with weights summing to the subscriber count.

    Each stratum is ordered by a seeded IMSI hash, so row order and task retries do not affect the sample.
    """
    population_df = _subscriber_volumes(kpi).select(
        "servedimsi", "region", (col("vol_5g") > 0).alias("has_5g"), "vol_4g", "vol_5g"
    )
    hash_order = [xxhash64(lit(seed), "servedimsi"), "servedimsi"]
    sample_size = ceil(col("group_rows") / one_in)
    return (
        number_rows(population_df, ["region", "has_5g"], hash_order)
        .filter(col("row_no") <= sample_size)
        .select(
            *population_df.columns, (col("group_rows") / sample_size).alias("weight")
        )
    )


def subscriber_panel(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible, weighted 5% sample of subscribers for surveys and quick estimates."""
    return draw_panel(_load_kpi(spark, data_dir), seed=seed)
