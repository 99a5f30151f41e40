"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from rollmatch.session import build_session
from rollmatch.sources.scratch import CHECKPOINT_SETTING
from tests.odd_tables import write_edge_case_tables

# Tests run thousands of tiny jobs, which benefit from small buffers and the JVM's C1 compiler. The
# unusual time zone exposes results that accidentally depend on the session time zone.
_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("rollmatch-tests", "local[4]", _SPARK_CONF)
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables with 10,000 voters."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables of mostly edge-case values and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
