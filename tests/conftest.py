import os
from pathlib import Path

import pytest

from flowtally.plans.lookup import BROADCAST_BYTES_SETTING
from flowtally.plans.skew import TASK_ROWS_SETTING
from flowtally.session import build_session
from flowtally.sources.inputs import INPUT_SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with an unusual UTC offset to catch results that depend on the time zone."""
    session = build_session(
        "flowtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths (salting and slicing)."""
    thresholds = {
        BROADCAST_BYTES_SETTING: "-1",
        TASK_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), {name: [] for name in INPUT_SCHEMAS}
    )
