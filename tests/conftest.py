"""Shared fixtures. ``TEST_DATA_DIR`` points to the root directory of the sample datasets."""

import os
from pathlib import Path

import pytest

from skyledger.scratch import release_scratch
from skyledger.session import build_session
from skyledger.sources.datasets import load
from tests.building import write_table
from tests.edge_tables import write_edge_tables

# Compilation dominates the suite's hundreds of short queries, so tune the JVM to compile quickly.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "skyledger tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={derby_log}",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST transitions to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _release_scratch():
    yield
    release_scratch()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("edge-tables")
    write_edge_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def table_of(spark, tmp_path_factory):
    """Return a factory that builds an input table from dicts, filling missing columns with null."""

    def build(name, rows):
        data_dir = tmp_path_factory.mktemp(name)
        write_table(data_dir, name, rows)
        return load(spark, str(data_dir), name)

    return build
