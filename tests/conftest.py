import os
from pathlib import Path

import pytest

from tablewatch.session import build_session
from tablewatch.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Copenhagen",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample of the platform's tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a sample with enough history to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), seed=1, size=200)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over realistic, edge-case (nulls, duplicates and ties) and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Lower the size thresholds so that small tables are shuffled, salted and partitioned like large ones."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.tablewatch.taskRows": "2"}
    )
