"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from storelens.runtime.session import build_session, session_settings
from tests.builders import write_data_folder
from tests.messy_chain import generate_dirty_tables, add_random_cents


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which are fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A realistic dataset for a retail chain of 100 stores."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """A small dataset with frequent data quality issues of every kind."""
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def cents_dir(tmp_path_factory):
    """The dirty dataset with fractional amounts, whose floating-point sums depend on summation order."""
    return write_data_folder(
        tmp_path_factory.mktemp("cents"), **add_random_cents(generate_dirty_tables())
    )


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans on a cluster."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
