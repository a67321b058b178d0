"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from kithgraph.session import build_session, session_settings
from tests.odd_network import make_edge_case_tables
from tests.support import AT_SCALE_CONF, write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--sweeps", action="store_true", help="also run the tests marked 'sweep'"
    )


def pytest_collection_modifyitems(config, items):
    # Run the end-to-end job tests first: their jobs run concurrently, warming up the JVM fastest.
    items.sort(key=lambda item: item.path.name != "test_jobs.py")
    if not config.getoption("--sweeps"):
        config.hook.pytest_deselected(
            items=[item for item in items if "sweep" in item.keywords]
        )
        items[:] = [item for item in items if "sweep" not in item.keywords]


@pytest.fixture(scope="session")
def spark():
    """Create a small local session in a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "kithgraph-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, AT_SCALE_CONF):
        yield


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
