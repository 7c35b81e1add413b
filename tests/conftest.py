"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from forecourt.session import build_session
from forecourt.sources.schemas import SCHEMAS
from tests.odd_tables import write_edge_case_tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return data_dir


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that tests on small data still cross partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
