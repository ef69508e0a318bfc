"""Spark session and data directory fixtures shared by all tests."""

import os
from collections import namedtuple
from pathlib import Path

import pytest

from tests import datasets
from tests.support import write_tables
from tierwatch.session import build_session

Inputs = namedtuple("Inputs", "spark data_dir")

# Disable broadcast joins and partition coalescing so small inputs take the same code paths as very
# large ones. The time zone observes daylight saving time, which must not affect any result.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tierwatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that plans queries as if every input were large."""
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **datasets.empty_tables())


@pytest.fixture(scope="session")
def worked_example_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked_example"), **datasets.worked_example()
    )


@pytest.fixture(
    params=[("spark", "sample_dir"), ("spark_at_scale", "awkward_dir")], ids="-".join
)
def inputs(request):
    """Return job arguments: sample data on `spark`, or edge-case data on `spark_at_scale`."""
    return Inputs(*map(request.getfixturevalue, request.param))


@pytest.fixture
def data(tmp_path):
    """Return a function that adds tables to this test's data directory, keeping existing ones."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
