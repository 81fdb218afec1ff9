import os
from pathlib import Path

import pytest

from featuretide.session import build_session
from featuretide.sources.logs import ALL_LOGS
from tests.support.awkward import generate_edge_case_rows
from tests.support.rows import deliver

# The tests run many short jobs, which do not benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a non-UTC time zone with DST, to catch time zone dependencies."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_logs():
    """A folder with one week of realistic logs."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_logs(spark, tmp_path_factory):
    """A folder of small edge-case logs with ties, boundary values, hot keys and dirty data."""
    folder = tmp_path_factory.mktemp("awkward")
    for log, rows in generate_edge_case_rows(seed=1).items():
        for part in range(3):
            deliver(folder, log, rows[part::3])
    return folder


@pytest.fixture(scope="session")
def empty_logs(spark, tmp_path_factory):
    """A folder of empty logs shared across tests."""
    folder = tmp_path_factory.mktemp("empty")
    for log in ALL_LOGS:
        deliver(folder, log, [])
    return folder


@pytest.fixture
def logs(spark, tmp_path):
    """A folder of empty logs for a test to append rows to."""
    for log in ALL_LOGS:
        deliver(tmp_path / "logs", log, [])
    return tmp_path / "logs"


@pytest.fixture
def output(tmp_path):
    """A fresh output path for a job."""
    return str(tmp_path / "output")


@pytest.fixture
def lose_executors(spark):
    """A function that simulates losing all executors by dropping cached blocks and shuffle data."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def simulate_executor_loss():
        block_manager = spark_env.blockManager()
        for rdd_id in java_context.getPersistentRDDs():
            block_manager.master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnHost(
            block_manager.blockManagerId().host()
        )

    return simulate_executor_loss
