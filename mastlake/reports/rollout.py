"""Reports on 5G rollout progress and site upgrade planning.

`usage_df` holds usage records and `cells_df` the current cell lookup, with one row per cell.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    sort_array,
    struct,
    try_divide,
    when,
)

from mastlake.functions.numbers import sum_where
from mastlake.operators.joins import broadcast_if_small
from mastlake.operators.ranking import top_per_key
from mastlake.operators.spatial import with_cluster, with_nearest
from mastlake.plans.lookups import (
    current_cells,
    is_5g_cell,
    site_launch_days,
    with_5g_site_flag,
    with_cell,
)
from mastlake.plans.usage import is_session, usage_records
from mastlake.sources.scratch import materialize

_PLAN_SCHEMA = pa.schema(
    {
        "pick_no": "int32",
        "site_id": "string",
        "gained": "int64",
        "covered_total": "int64",
    }
)


def province_coverage(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Count sites, 5G sites, subscribers and subscribers seen on a 5G site per province."""
    cells_df = with_5g_site_flag(cells_df).dropna(subset="wilaya")
    site_counts = cells_df.groupBy("wilaya").agg(
        count_distinct("site_id").alias("sites"),
        count_distinct(when(col("on_5g_site"), col("site_id"))).alias("sites_5g"),
    )
    subscriber_counts = (
        with_cell(usage_df, cells_df, "wilaya", "on_5g_site")
        .dropna(subset=["servedimsi", "wilaya"])
        .groupBy("wilaya", "servedimsi")
        .agg(bool_or("on_5g_site").alias("covered"))
        .groupBy("wilaya")
        .agg(count("*").alias("subscribers"), count_if("covered").alias("covered"))
    )
    province_counts = site_counts.join(subscriber_counts, "wilaya", "left").fillna(0)
    return province_counts.withColumn("coverage", try_divide("covered", "subscribers"))


def wilaya_5g_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of 5G sites per province and the share of subscribers seen on them."""
    return province_coverage(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def launch_impact(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Aggregate traffic for the week before and after each 5G launch, if the data spans both weeks."""
    period = usage_df.agg(
        struct(F.min("usage_day").alias("first"), F.max("usage_day").alias("last"))
    )
    launches_df = materialize(
        site_launch_days(cells_df)
        .withColumn("period", period.scalar())
        .filter(
            col("launch_day").between(col("period.first") + 7, col("period.last") - 7)
        )
        .drop("period")
    )
    day_offset = datediff("usage_day", "launch_day")
    weeks = {"before": day_offset.between(-7, -1), "after": day_offset.between(1, 7)}
    traffic_df = (
        usage_df.join(broadcast_if_small(launches_df), "cell_id")
        .groupBy("site_id", "servedimsi")
        .agg(
            *(
                F.sum(when(in_week, col("volume"))).alias(week)
                for week, in_week in weeks.items()
            )
        )
        .groupBy("site_id")
        .agg(
            *(F.sum(week).alias(f"volume_{week}") for week in weeks),
            *(
                expr(f"count(servedimsi, {week}) AS subscribers_{week}")
                for week in weeks
            ),
        )
    )
    return (
        launches_df.select("site_id", "launch_day")
        .distinct()
        .join(traffic_df, "site_id", "left")
        .fillna(0)
    )


def site_launch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's traffic in the week before and the week after its 5G launch."""
    return launch_impact(usage_records(spark, data_dir), current_cells(spark, data_dir))


def upgrade_candidates(
    usage_df: DataFrame, cells_df: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top non-5G sites per region, ranked by volume from existing 5G subscribers.

    Traffic on other sites is retained with a null `site_id` until 5G subscribers have been identified.
    """
    candidates_df = (
        with_5g_site_flag(cells_df)
        .filter(~col("on_5g_site"))
        .dropna(subset=["site_id", "region"])
    )
    demand_df = (
        with_cell(
            usage_df.dropna(subset="servedimsi"), candidates_df, "region", "site_id"
        )
        .groupBy("servedimsi", "region", "site_id")
        .agg(F.sum("volume").alias("volume"), bool_or(is_session()).alias("on_5g"))
        .withColumn("on_5g", bool_or("on_5g").over(Window.partitionBy("servedimsi")))
        .filter(col("on_5g") & col("site_id").isNotNull())
        .groupBy("region", "site_id")
        .agg(count("*").alias("subscribers_5g"), F.sum("volume").alias("volume"))
    )
    ranked_df = top_per_key(demand_df, ["region"], [desc("volume"), "site_id"], top_n)
    return ranked_df.select("region", "position", "site_id", "subscribers_5g", "volume")


def upgrade_candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 non-5G sites per region with the most traffic from 5G subscribers."""
    return upgrade_candidates(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def nearest_5g_cells(usage_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return the demand and nearest 5G cell for each non-5G cell that has coordinates and usage."""
    geolocated_df = cells_df.dropna(subset="longitude").select(
        "cell_id", "technologie", "longitude", "latitude"
    )
    demand_df = (
        usage_df.join(
            broadcast_if_small(geolocated_df.filter(~is_5g_cell())), "cell_id"
        )
        .groupBy("cell_id", "longitude", "latitude")
        .agg(
            count_distinct("servedimsi").alias("subscribers"),
            F.sum("volume").alias("volume"),
        )
    )
    return with_nearest(
        demand_df, geolocated_df.filter(is_5g_cell()), "cell_id"
    ).select(
        "cell_id",
        col("nearest").alias("nearest_5g_cell"),
        "distance_km",
        "subscribers",
        "volume",
    )


def distance_to_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each non-5G cell's demand and its distance to the nearest 5G cell."""
    return nearest_5g_cells(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def cluster_5g_cells(
    usage_df: DataFrame, cells_df: DataFrame, radius_km: float = 3.0
) -> DataFrame:
    """Assign each geolocated 5G cell to a connected component (island), linking cells within `radius_km`."""
    geolocated_df = (
        cells_df.filter(is_5g_cell())
        .select("cell_id", "longitude", "latitude")
        .dropna()
    )
    clustered_df = materialize(
        with_cluster(geolocated_df, radius_km).select("cell_id", "cluster")
    )
    cell_counts = clustered_df.groupBy("cluster").agg(
        F.min("cell_id").alias("island_id"), count("*").alias("island_cells")
    )
    subscriber_counts = (
        usage_df.join(broadcast_if_small(clustered_df), "cell_id")
        .groupBy("cluster")
        .agg(count_distinct("servedimsi").alias("island_subscribers"))
    )
    return clustered_df.join(
        cell_counts.join(subscriber_counts, "cluster", "left").fillna(0), "cluster"
    ).drop("cluster")


def coverage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 5G cells into contiguous coverage areas and count the subscribers in each area."""
    return cluster_5g_cells(
        usage_records(spark, data_dir), current_cells(spark, data_dir)
    )


def plan_upgrades(
    usage_df: DataFrame, cells_df: DataFrame, max_sites: int = 10
) -> DataFrame:
    """Run greedy maximum coverage: repeatedly select the site with the most uncovered subscribers.

    Subscribers are aggregated once into site sets, each bounded by the number of sites. Each iteration
    runs one aggregation over the sets with no previously selected site and collects only the top row.
    """
    site_cells_df = with_5g_site_flag(cells_df).dropna(subset="site_id")
    site_sets_df = materialize(
        with_cell(usage_df, site_cells_df, "site_id", "on_5g_site")
        .select(
            "servedimsi",
            when(~col("on_5g_site"), col("site_id")).alias("site_id"),
            "on_5g_site",
        )
        .dropna(subset=["servedimsi", "on_5g_site"])
        .distinct()
        .groupBy("servedimsi")
        .agg(
            when(~bool_or("on_5g_site"), sort_array(collect_set("site_id"))).alias(
                "sites"
            )
        )
        .groupBy("sites")
        .agg(count("*").alias("subscribers"))
    )
    covered_total = site_sets_df.agg(
        sum_where(col("sites").isNull(), "subscribers")
    ).first()[0]
    plan_rows = []
    for pick_no in range(1, max_sites + 1):
        best_site = (
            site_sets_df.select(explode("sites").alias("site_id"), "subscribers")
            .groupBy("site_id")
            .agg(F.sum("subscribers").alias("gained"))
            .orderBy(desc("gained"), "site_id")
            .first()
        )
        if best_site is None:
            break
        covered_total += best_site.gained
        plan_rows.append(
            {"pick_no": pick_no, **best_site.asDict(), "covered_total": covered_total}
        )
        site_sets_df = site_sets_df.filter(~array_contains("sites", best_site.site_id))
    return usage_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, _PLAN_SCHEMA)
    )


def site_upgrade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next ten sites to upgrade to 5G, each chosen to cover the most additional subscribers."""
    return plan_upgrades(usage_records(spark, data_dir), current_cells(spark, data_dir))
