"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from functools import partial

import pytest

from lotcast.session import build_session
from lotcast.sources.tables import literal_frame
from tests.rough_tables import write_dirty_copy

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Every sort and aggregation would otherwise allocate a 64 MB page for a few rows.
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest raw dataset."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a raw dataset with enough markets to evaluate model accuracy."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest raw dataset with many extra dirty values injected."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""
    return partial(literal_frame, spark)
