"""Shared fixtures. Set `TEST_DATA_DIR` to the directory with `sf0.001`, `sf0.01` and `sf0.1`."""

import os

import pytest

from lapwise.operators.crowding import SKEW_THRESHOLD_SETTING
from lapwise.session import build_session
from lapwise.sinks.database import session_database
from tests.odd_rows import generate_edge_case_tables
from tests.support import land_rows, settings

# Tests run thousands of tiny jobs, too short to benefit from full JIT compilation or parallel GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lapwise-tests",
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        land_rows(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(params=["medium_data", "odd_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark):
    """Provide an in-memory database embedded in the Spark process."""
    with session_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def crowded_at_ten_rows(spark):
    """Lower the skew threshold to 10 rows so that small groups exercise the skew-handling path."""
    with settings(spark, {SKEW_THRESHOLD_SETTING: "10"}):
        yield
