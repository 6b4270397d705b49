"""Shared fixtures: a local Spark session and the test data directories."""

import os
from uuid import uuid4

import pytest

from martwright.session import build_session, scoped_settings
from martwright.sources.schemas import INPUT_SCHEMAS
from tests import awkward_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        # The full plan text is unused, and rendering it takes longer than running many steps.
        "spark.sql.ui.explainMode": "simple",
        # Tests write tiny tables thousands of times; CRC and _SUCCESS files would triple the count.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Use a time zone with DST to expose any conversion to timezone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("martwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        spark, tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, ())
    )


@pytest.fixture
def database(spark):
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def as_if_large(spark):
    """Disable auto broadcast joins and AQE partition coalescing to get large-table query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield
