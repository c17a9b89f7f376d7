"""Shared fixtures for the Spark session and the sample tables."""

import os
from pathlib import Path

import pytest

from linguapath.session import build_session, session_settings
from tests.rough_tables import write_low_cardinality_tables
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Avoid truncating paths: tests that inspect scans identify them by their full path.
            "spark.sql.maxMetadataStringLength": "400",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def tangled_tables(tmp_path_factory):
    return write_low_cardinality_tables(tmp_path_factory.mktemp("tangled"), seed=1)


@pytest.fixture(params=["medium_tables", "tangled_tables"])
def any_tables(request):
    """Parametrise a test over the sample tables and small synthetic tables full of edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
