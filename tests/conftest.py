"""Shared pytest fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, generate_extreme_value_tables
from tests.support import (
    NO_BROADCAST_CONF,
    make_minimal_sources,
    get_samples_dir,
    settings,
    write_sources,
)
from tramlake.session import build_session
from tramlake.storage.store import Store

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Disable the JVM's optimising compiler: it only wastes CPU on the many tiny test jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return get_samples_dir()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def extreme_dir(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("extreme"), **generate_extreme_value_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_with(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes tables to a new directory. Omitted dimensions get one member."""
    counter = count()
    return lambda **tables: write_sources(
        tmp_path / f"source{next(counter)}", **(make_minimal_sources() | tables)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    with settings(spark, NO_BROADCAST_CONF):
        yield
