from __future__ import annotations

import os
from pathlib import Path

import pytest

from reelmood.plans.lookup import BROADCAST_LIMIT_KEY
from reelmood.session import build_session, temporary_settings
from tests import made_up

# The event log is only used to inspect the query plans that a job executes.
_UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_UNLOGGED_EVENTS),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # On tables this small, compiling a query takes longer than running it.
        "spark.sql.codegen.wholeStage": "false",
    }
    session = build_session("reelmood-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Return the directory of sample tables with nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("There are no odd tables beside the sample tables")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every lookup uses the code path for large tables."""
    limits = {BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, limits):
        yield
