"""Shared fixtures for the Spark session and the jobs' input data directories."""

import os
from pathlib import Path

import pytest

from tableprep.session import build_session, session_settings
from tests.odd_shop import generate_edge_case_shop
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small shop dataset with nulls, duplicates, ties and edge-case strings."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a shop dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_blocks(spark):
    """Lower the hot-key threshold to three rows, so that skewed groups are split into three-row blocks."""
    with session_settings(spark, {"spark.tableprep.hotGroupRows": "3"}):
        yield
