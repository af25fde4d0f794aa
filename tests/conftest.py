"""Shared fixtures: a local Spark session and input table directories."""

import os

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables
from textmood.session import build_session
from textmood.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def shared_spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, so planning and compilation dominate the runtime.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # A UTC+05:45 offset exposes any date or hour that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("textmood tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(shared_spark):
    with scratch_scope(shared_spark):
        yield shared_spark


@pytest.fixture(scope="session")
def sample_dir():
    """Directory containing 10,000 realistic posts and their dictionaries."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory containing small tables of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
