"""Shared fixtures: a single Spark application for the test suite, and common test archives."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skycurves import session
from tests.archives import build_edge_case_tables, write_archive

# The tests run many short jobs, which finish before the JVM's C2 JIT compiler would pay off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        session.CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
    }
    spark_session = session.build_session("local[*]", spark_conf)
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with low thresholds that force the plans for large or skewed input."""
    new_session = spark.newSession()
    new_session.conf.set(session.MAX_GROUP_ROWS, 20)
    new_session.conf.set(session.MAX_CELL_POINTS, 30)
    new_session.conf.set(session.MAX_BROADCAST_ROWS, 0)
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return new_session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with the default plans and once with the plans for large input."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


def _get_sample_archive_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample archives",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small() -> str:
    return _get_sample_archive_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _get_sample_archive_path("sf0.1")


@pytest.fixture(scope="session")
def odd(small: str) -> str:
    """Return the small archive with injected nulls and duplicates, falling back to `small`."""
    path = _get_sample_archive_path("odd")
    return path if os.path.isdir(path) else small
