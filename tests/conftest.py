"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from basketflow.session import local_settings, start_session
from basketflow.sources.store import Store
from tests import odd_tables
from tests.support import arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            **local_settings(8),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Test inputs are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a time zone with daylight saving time to check that results do not depend on it.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def pool():
    """Yield a thread pool for running small Spark jobs concurrently, since query planning dominates their runtime."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
