"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest

from cellkpi.runtime.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import large_table_paths, recording_plans


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once and uses a time zone that observes DST."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path of the dataset with 1,000 readings."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of the dataset with 10,000 readings."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return the path of a small dataset with skew, ties, duplicates, nulls and malformed text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the large-table code paths for the duration of the test."""
    with large_table_paths(spark):
        yield


@pytest.fixture
def written_plans():
    """Capture the physical plan of every DataFrame written, staged or checkpointed in the test."""
    with recording_plans() as plans:
        yield plans


@pytest.fixture
def cores(spark, monkeypatch):
    """Return a function that patches ``defaultParallelism`` for the duration of the test."""
    return lambda num_cores: monkeypatch.setattr(
        type(spark.sparkContext), "defaultParallelism", num_cores
    )
