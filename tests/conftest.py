"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shelfwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated data sets for the whole-query tests: folders under TEST_DATA_DIR,"
        " or 'awkward' (optionally 'awkward:SEED') for small generated tables full of edge cases",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_set", metafunc.config.getoption("tables", "awkward").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # On inputs this small, the C2 JIT compiler costs more time than it saves.
            "spark.driver.defaultJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join plans used for large tables."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(data_set, request):
    name, _, seed = data_set.partition(":")
    if name != "awkward":
        return str(request.getfixturevalue("sample_data") / name)
    request.getfixturevalue("without_broadcast")
    if seed:
        return write_edge_case_tables(
            request.getfixturevalue("tmp_path") / "tables", int(seed)
        )
    return request.getfixturevalue("awkward_dir")
