"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from fleetsight.session import build_session
from fleetsight.sources.store import LogStore
from fleetsight.tables import ROLLOUT_LOGS, SERVERS
from tests.awkward_fleet import generate_edge_case_fleet
from tests.builders import frame, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_fleet(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = dict.fromkeys([*generate_edge_case_fleet(1), ROLLOUT_LOGS], [])
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def rows(spark: SparkSession):
    """`rows(table, *changes)` builds a DataFrame from valid defaults and the given overrides."""
    return partial(frame, spark)


@pytest.fixture
def store(spark: SparkSession, rows, tmp_path) -> LogStore:
    """An empty store with servers 1 and 2 registered."""
    log_store = LogStore(spark, str(tmp_path / "store"))
    log_store.servers.insert_missing(
        rows(SERVERS, {}, {"server_id": 2, "ip_address": "192.0.2.2"})
    )
    return log_store
