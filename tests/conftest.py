"""Spark session and data fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, write_data_dir
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def spark_as_if_large(spark) -> SparkSession:
    """Return a session that forces large-input code paths and uses a time zone with DST."""
    session = spark.newSession()
    for name, value in {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
