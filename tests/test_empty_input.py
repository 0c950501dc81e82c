"""A day with no data must produce an empty result, even for jobs that iterate, train models or persist data."""

import pytest

from mastlake.registry import ANALYSES
from tests.datasets import write_empty_dataset


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    return write_empty_dataset(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name",
    [
        "kpi_daily_subscriber",
        "party_sync",
        "identity_clusters",
        "site_upgrade_plan",
        "churn_risk",
        "usage_segments",
        "wilaya_traffic_forecast",
        "fraud_suspect_scores",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert ANALYSES[name](spark, empty_dir).isEmpty()
