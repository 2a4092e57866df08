"""Spark session and input data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from taktline.plans.lookup import BROADCAST_BYTES_CONF
from taktline.plans.slices import MIN_SLICE_ROWS_CONF
from taktline.schema import INPUT_TABLES
from taktline.session import build_session
from tests.odd_plant import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A session in a time zone with a DST transition on 2025-03-30, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-table code paths on small data, using tiny slices and no lookup broadcasts."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_CONF, "2")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1 to run this test."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """A sample dataset with one week of data for 12 machines."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small dataset of edge cases, with each table split across three files."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, [])
    )
