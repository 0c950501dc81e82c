"""Tests that the models are accurate on held-out data and that it does not leak into training."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from mastlake.dates import DEFAULT_CUTOFF
from mastlake.models import forecast, fraud, outlook, segments
from mastlake.plans.lookups import current_cells, current_offers, latest_cell_versions
from mastlake.plans.usage import typed_records, usage_records, valid_sessions
from mastlake.sources.dataset import SCHEMAS, Dataset
from mastlake.sources.scratch import materialize
from tests.builders import make_cell, make_dataframe, session, staging
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def records(data):
    return materialize(usage_records(data.spark, data.folder))


@pytest.fixture(scope="module")
def all_and_past(records):
    return records, records.where(col("usage_day") < DEFAULT_CUTOFF).repartition(3)


@pytest.fixture(scope="module")
def snapshots(spark, data, all_and_past):
    lookups = current_offers(spark, data.folder), current_cells(spark, data.folder)
    activity_dfs = (
        outlook.daily_activity(usage_df, *lookups) for usage_df in all_and_past
    )
    return [
        outlook.weekly_snapshots(activity_df, DEFAULT_CUTOFF)
        for activity_df in activity_dfs
    ]


def compute_auc(rows) -> float:
    positives, negatives = (
        np.array([score for _, label, score in rows if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("score", [outlook.score_adoption, outlook.score_churn])
def test_next_week_predictions_meet_auc_threshold_without_leakage(snapshots, score):
    full_df, past_only_df = map(score, snapshots)
    rows = full_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert compute_auc(rows) >= 0.65
    assert_rows(
        past_only_df.select("servedimsi", "score"),
        [(row.servedimsi, row.score) for row in rows],
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, data, all_and_past
):
    cells_df = current_cells(spark, data.folder)
    full_df, past_only_df = (
        forecast.forecast_volumes(df, cells_df, DEFAULT_CUTOFF) for df in all_and_past
    )
    rows = full_df.collect()
    assert set(Counter(row.wilaya for row in rows).values()) == {7}
    errors = {
        name: sum(abs(row[name] - row.actual) for row in rows)
        for name in ("forecast", "naive")
    }
    assert errors["forecast"] < errors["naive"]
    assert_rows(past_only_df.drop("actual"), full_df.drop("actual").collect())


def make_usage_before_cutoff(spark, volumes_by_age: dict):
    """Build one subscriber's usage, one record per age (days before the cutoff), plus offer and cell lookups."""
    times = {
        age: f"{DEFAULT_CUTOFF - timedelta(days=age)} 12:00:00"
        for age in volumes_by_age
    }
    inputs = staging(
        spark,
        [
            session("a", up=str(volumes_by_age[age]), time=time)
            for age, time in times.items()
        ],
    )
    return (
        typed_records(valid_sessions(inputs.session)),
        inputs.offers,
        latest_cell_versions(inputs.cells),
    )


def test_oldest_of_twelve_training_weeks_affects_forecast(spark):
    def compute_total_forecast(first_day_volume: int) -> float:
        usage_df, _, cells_df = make_usage_before_cutoff(
            spark, {age: 100 + age % 7 for age in range(1, 84)} | {84: first_day_volume}
        )
        return sum(
            row.forecast
            for row in forecast.forecast_volumes(
                usage_df, cells_df, DEFAULT_CUTOFF
            ).collect()
        )

    assert compute_total_forecast(250) != pytest.approx(
        compute_total_forecast(100), rel=1e-4
    )


def test_snapshots_cover_all_weeks_unless_training_weeks_is_set(spark):
    activity_df = outlook.daily_activity(
        *make_usage_before_cutoff(spark, dict.fromkeys([84, 79, 78, 15, 12, -6, -7], 1))
    )
    columns = [
        "weeks_ago",
        "records",
        "records_3d",
        "records_7d",
        "idle_days",
        "adopted",
        "silent",
    ]
    inactive = [(week, 3, 0, 0, 78 - 7 * week, False, True) for week in range(4, 11)]
    latest = [
        (0, 5, 0, 0, 12, True, False),
        (1, 5, 0, 1, 5, False, True),
        (2, 4, 1, 1, 1, True, False),
    ]
    expected = [
        *latest,
        (3, 3, 0, 0, 57, True, False),
        *inactive,
        (11, 3, 2, 3, 1, False, True),
    ]
    assert_rows(
        outlook.weekly_snapshots(activity_df, DEFAULT_CUTOFF).select(columns), expected
    )
    assert_rows(
        outlook.weekly_snapshots(activity_df, DEFAULT_CUTOFF, training_weeks=2).select(
            columns
        ),
        latest,
    )


def test_usage_clusters_are_compact_and_deterministic(records):
    features_df = segments.build_usage_features(records)
    clustered_df = segments.cluster_usage_features(features_df)
    pdf = clustered_df.toArrow().to_pandas()
    features = pdf[["log_volume", "uplink_share", "night_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= (scaled**2).to_numpy().sum() / 3
    )
    assert_rows(
        segments.cluster_usage_features(features_df.repartition(5)),
        clustered_df.collect(),
    )


def test_imputed_segments_beat_majority_class_baseline(data, records):
    rows = segments.predict_segments(data.table("party_extract"), records).collect()
    label_counts = Counter(row.label for row in rows if row.label is not None)
    assert len({row.id for row in rows}) == len(rows)
    assert {row.predicted for row in rows} <= label_counts.keys() - {"?", ""}
    correct_count = sum(row.predicted == row.label for row in rows)
    assert correct_count - max(label_counts.values()) >= 0.1 * label_counts.total()


def test_segment_prediction_excludes_own_label_from_training(spark):
    phones = {
        "labelled": "0700000009",
        **{f"unlabelled {i}": f"070000000{i}" for i in range(6)},
    }
    customers = [
        {
            "id": name,
            "contact_phone": phone,
            "segmentation_category": "GOLD" if name == "labelled" else "?",
        }
        for name, phone in phones.items()
    ]
    inputs = staging(
        spark, [session(name, servedmsisdn=phone) for name, phone in phones.items()]
    )
    export_df = make_dataframe(spark, SCHEMAS["party_extract"], customers)
    predictions_df = segments.predict_segments(
        export_df, typed_records(valid_sessions(inputs.session))
    )
    assert_rows(
        predictions_df,
        [
            ("labelled", "GOLD", None),
            *((name, None, "GOLD") for name in list(phones)[1:]),
        ],
    )


def test_flags_injected_fraud_with_correct_reason_and_no_false_positives(spark):
    # Synthetic population with one gateway, one cloned SIM and a SIM farm on a single device.
    def make_session(sim, device_id, hour, cell_id="near"):
        time = f"2026-05-10 {hour:02}:00:00"
        return session(
            sim,
            cell=cell_id,
            up=f"{device_id}000",
            time=time,
            servedimeisv=f"{device_id:014}00",
        )

    sessions = [
        make_session(f"usual{n}", n, hour)
        for n in range(100, 400)
        for hour in range(n % 4 + 1)
    ]
    sessions += [
        make_session("gateway", 50, hour) for hour in range(24) for _ in range(30)
    ]
    sessions += [
        make_session("clone", 51, hour, cell_id)
        for hour in range(6)
        for cell_id in ("near", "far")
    ]
    sessions += [make_session(f"farm{n}", 52, 9) for n in range(20)]
    inputs = staging(
        spark, sessions, cells=[make_cell("near"), make_cell("far", north="26.5")]
    )
    usage_df = typed_records(valid_sessions(inputs.session))
    scores_df = fraud.score_outliers(
        fraud.fraud_signals(usage_df, latest_cell_versions(inputs.cells))
    )
    expected = [("gateway", "records_per_day"), ("clone", "far_apart_hours")]
    expected += [(f"farm{n}", "sims_on_device") for n in range(20)]
    assert_rows(scores_df.where("is_suspect").select("servedimsi", "reason"), expected)
