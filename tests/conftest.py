"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from staffledger.operators.skew import HOT_KEY_ROWS_CONF
from staffledger.session import build_session
from staffledger.sources.schemas import ALL_TABLES, CORE_TABLES
from staffledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST, which must not affect timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in ALL_TABLES}
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stocked(warehouse, awkward_dir):
    """Return a warehouse whose core tables are seeded with edge-case data."""
    return warehouse.adopt(awkward_dir, *CORE_TABLES)


@pytest.fixture
def heavy_keys(spark):
    """Lower the hot key threshold to 12 rows and disable AQE partition coalescing."""
    settings = {
        HOT_KEY_ROWS_CONF: "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
