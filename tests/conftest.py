"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from fareword.session import build_session
from tests import odd_tables
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, ties and boundary values."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty versions of the edge-case tables."""
    tables = {
        name: table.slice(0, 0) for name, table in odd_tables.build_tables().items()
    }
    tables["zone_csv_lines"] = odd_tables.build_tables()["zone_csv_lines"].slice(0, 1)
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["small", "odd", "empty", "odd-as-if-huge"])
def any_dir(request, spark):
    """Yield each kind of data directory; the last case forces the large-scale query plans."""
    dataset, _, large_scale = request.param.partition("-")
    with settings(spark, LARGE_SCALE_SETTINGS if large_scale else {}):
        yield request.getfixturevalue(f"{dataset}_dir")
