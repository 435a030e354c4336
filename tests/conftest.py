"""Shared fixtures for the Spark session, test data folders and settings."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from loanloom import workspace
from loanloom.operators import lookup, quantiles, running, spreading
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import read_table
from loanloom.tuning import default_settings
from tests import odd_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample tables with about 600 loans."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample tables with about 6,000 loans, enough for models to learn the signal."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample tables with about 60,000 loans."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables in which nearly every row has a data quality issue."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def book(spark: SparkSession, medium_dir: str) -> DataFrame:
    return read_table(spark, medium_dir, "loans")


@pytest.fixture
def output(tmp_path) -> OutputFolder:
    return OutputFolder(str(tmp_path / "output"))


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(workspace, "SMALL_ROWS", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    monkeypatch.setattr(lookup, "SALTS", 3)
    monkeypatch.setattr(spreading, "LARGE_PIECE_ROWS", 0)
    monkeypatch.setattr(running, "ONE_TASK_ROWS", 0)
    monkeypatch.setattr(running, "BLOCK_ROWS", 7)
    monkeypatch.setattr(quantiles, "COLUMN_FINENESS", 1)
    monkeypatch.setattr(quantiles, "GROUP_FINENESS", 1)
    monkeypatch.setattr(quantiles, "BINS_PER_PASS", 32)
    large_scale_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, large_scale_settings):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default thresholds and with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
