import os
from pathlib import Path

import pytest

from mastlake.session import build_session
from mastlake.sources.storage import unique_name
from mastlake.sources.warehouse import Warehouse
from tests.datasets import write_dirty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # A half-hour UTC offset with DST exposes any unintended dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": False,
        "spark.log.level": "OFF",
        "spark.driver.memory": "3g",
        # The suite compiles thousands of small plans in one JVM, and none runs long enough to benefit from full JIT.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
    }
    session = build_session("tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", unique_name("test"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Path to a copy of the sf0.01 dataset with extra nulls, duplicate rows and skewed keys."""
    return write_dirty_dataset(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))
