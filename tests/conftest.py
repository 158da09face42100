"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from metermill.session import create_session
from metermill.sources.storage import HadoopLocation
from tests import awkward_estate
from tests.compare import SqlResults


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(settings):
    """Disable partition coalescing and auto-broadcast joins so small tables behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def folder(spark, tmp_path) -> HadoopLocation:
    """Return an empty temporary directory for the current test."""
    return HadoopLocation(spark, str(tmp_path))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_estate.write(
        awkward_estate.build_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in awkward_estate.build_tables().items()
    }
    return awkward_estate.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def medium_sql(medium_dir) -> SqlResults:
    return SqlResults(medium_dir)


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir) -> SqlResults:
    return SqlResults(awkward_dir)
