import os

import pytest

from tasteloom.session import build_session
from tests.sample_data import make_edge_case_tables, write_tables
from tests.support import WRITE_METHODS, assert_plan_scales, watching


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tasteloom-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # For tiny jobs, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Materializing a result hides its query plan, so check each plan at write time.
    with watching(*WRITE_METHODS, observe=assert_plan_scales):
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with about 5,600 realistic ratings."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with about 56,000 realistic ratings, enough to evaluate a model."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Data directory with ten times as much data as `medium_dir`."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[tuple]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
