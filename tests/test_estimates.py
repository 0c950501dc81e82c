"""Check that sketch and sample estimates match exact results within their stated error bounds."""

from datetime import timedelta
from math import ceil

import pytest
from pyspark.sql.functions import col

from mastlake.plans.lookups import current_cells, with_cell
from mastlake.plans.usage import usage_records
from mastlake.reports import estimates
from mastlake.reports.volumes import draw_panel


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def records(spark, data_dir):
    enriched_df = with_cell(
        usage_records(spark, data_dir),
        current_cells(spark, data_dir),
        "region",
        "wilaya",
    )
    return enriched_df.toArrow().to_pandas()


def test_distinct_subscribers_per_period(spark, data_dir, records):
    rows = records.dropna(subset=["servedimsi", "usage_day", "wilaya"])
    period_starts = {
        "day": rows.usage_day,
        "week": rows.usage_day.map(lambda day: day - timedelta(day.weekday())),
        "all": rows.groupby("wilaya").usage_day.transform("min"),
    }
    exact_counts = {
        (wilaya, period, start): (len(sims), sims.nunique())
        for period, period_start in period_starts.items()
        for (wilaya, start), sims in rows.servedimsi.groupby(
            [rows.wilaya, period_start]
        )
    }
    results = estimates.approx_distinct_subscribers(spark, data_dir).collect()
    assert sorted(row[:3] for row in results) == sorted(exact_counts)
    for row in results:
        record_count, subscriber_count = exact_counts[row[:3]]
        assert (row.records, row.subscribers) == (
            record_count,
            pytest.approx(subscriber_count, rel=0.05, abs=2),
        )


def test_volume_percentiles(spark, data_dir, records):
    groups = records.fillna({"region": "no region"}).groupby(["feed", "region"]).volume
    results = (
        estimates.approx_volume_percentiles(spark, data_dir)
        .fillna("no region")
        .collect()
    )
    assert len(results) == groups.ngroups
    for row in results:
        volumes = groups.get_group((row.feed, row.region))
        assert (row.records, row.max_volume) == (len(volumes), volumes.max())
        tolerance = 0.002 * len(volumes) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = (volumes < estimate).sum() + 1
            max_rank = (volumes <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(volumes)
                <= max_rank + tolerance
            )


def test_heavy_hitters(spark, data_dir, records):
    results = estimates.approx_heavy_hitters(spark, data_dir).collect()
    assert results
    for feed, rows in records.groupby("feed"):
        for kind in ("servedimsi", "cell_id", "offering_id"):
            counts = rows[kind].value_counts()
            heavy_hitters = {
                row.key_value: row
                for row in results
                if (row.feed, row.kind) == (feed, kind)
            }
            required_keys, allowed_keys = (
                set(counts.index[counts >= share * len(rows)])
                for share in (0.01, 0.005)
            )
            assert required_keys <= heavy_hitters.keys() <= allowed_keys
            for value, row in heavy_hitters.items():
                assert row.feed_records == len(rows)
                assert row.records == pytest.approx(
                    counts[value], abs=0.005 * len(rows)
                )


def test_panel_sample_has_exact_stratum_sizes_and_is_unbiased_and_deterministic(spark):
    kpi_df = spark.range(6001).selectExpr(
        "format_string('%05d', id) AS servedimsi",
        "CASE WHEN id = 6000 THEN 'tiny' WHEN id % 3 > 0 THEN 'large' END AS region",
        "id AS vol_4g",
        "bigint(id % 7 = 0) AS vol_5g",
    )
    stratum_sizes = kpi_df.groupBy("region", col("vol_5g") > 0).count().collect()
    panel = draw_panel(kpi_df).collect()
    for *stratum, size in stratum_sizes:
        weights = [row.weight for row in panel if [row.region, row.has_5g] == stratum]
        assert (len(weights), sum(weights)) == (ceil(size / 20), pytest.approx(size))
    assert 0.4 < sum(row.vol_4g > 3000 for row in panel) / len(panel) < 0.6
    assert set(draw_panel(kpi_df.repartition(3)).collect()) == set(panel)
    assert len(set(draw_panel(kpi_df, seed=1).collect()) & set(panel)) < len(panel) / 5
