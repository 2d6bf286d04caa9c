import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import MIN_HEAVY_ROWS_KEY
from tests.building import create_dirty_dataset, override_conf


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs TEST_DATA_DIR, the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Prague")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dirty dataset with extra nulls, duplicate rows, and a third of one shop's orders under one email."""
    return create_dirty_dataset(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def slicing(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that skew handling applies even to small inputs."""
    with override_conf(spark, MIN_HEAVY_ROWS_KEY, 1):
        yield
