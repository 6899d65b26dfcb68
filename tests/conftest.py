"""Fixtures for the Spark session, test data directories and query planning overrides."""

import os

import pytest

from statustide.models import recommendations
from statustide.operators import baskets, joins, neighbours, set_similarity
from statustide.session import build_session, session_settings
from tests.builders import GrowingLog, write_tables
from tests.odd_data import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny queries, so avoid debugging overhead.
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("statustide tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def directory(tmp_path):
    """Return a fresh output path for a job."""
    return str(tmp_path / "job")


@pytest.fixture
def few_partitions(spark):
    """Use two shuffle partitions to reduce state store overhead for small streams."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def log(few_partitions, tmp_path):
    """Return an empty topic log that tests can append to."""
    return GrowingLog(tmp_path / "log")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small inputs: no broadcast joins, many blocks, key salting and tiling."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(baskets, "ITEMS_PER_LANE", 2)
    monkeypatch.setattr(set_similarity, "SETS_PER_TILE", 3)
    monkeypatch.setattr(neighbours, "ENTRIES_PER_SLICE", 40)
    monkeypatch.setattr(recommendations, "PLACES_PER_TASK", 4)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def far_from_utc(spark):
    """Use a session time zone with a half-hour offset, where DST ends within the test data's time range."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield
