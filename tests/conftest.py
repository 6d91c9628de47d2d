"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from starkiln.session import local_session
from starkiln.sources.catalog import Database
from starkiln.sources.versioned import VersionedTable
from tests.feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "test")


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for versioned tables that range-partitions even small keyed tables."""
    return lambda name="table": VersionedTable(
        spark, str(tmp_path / name), rows_per_range=20
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths on small data: salting, multiple tasks and no broadcasts."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("starkiln.sources.sizes.ALWAYS_BROADCAST_BYTES", 0)
    monkeypatch.setattr("starkiln.operators.joins.ROWS_PER_SALT", 3)
    monkeypatch.setattr("starkiln.operators.dedupe.MAX_BROADCAST_DIGESTS", 0)
