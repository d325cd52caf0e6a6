import os
from functools import cache
from pathlib import Path

import pytest

from casemart.session import build_session, run_concurrently
from tests import odd_data
from tests.support import (
    LARGE_DATA_SETTINGS,
    rows_of,
    session_with_settings,
    write_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "casemart-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # The tests run thousands of tiny jobs, too short to benefit from JIT optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A realistic dataset with a few thousand cases."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the data set sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small dataset in which nearly every row is an edge case."""
    return write_dataset(tmp_path_factory.mktemp("odd data"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark, sample_dir, odd_dir, empty_dir):
    """A function returning a query's rows for a dataset. Runs and caches all three concurrently."""

    @cache
    def run_on_all_datasets(query):
        folders = (sample_dir, odd_dir, empty_dir)
        return run_concurrently(
            spark, lambda folder: rows_of(query(spark, folder)), folders
        )

    return lambda query, folder: run_on_all_datasets(query)[folder]


@pytest.fixture
def many_tasks(spark):
    """A session configured to process small test tables like large tables on a cluster."""
    return session_with_settings(spark, LARGE_DATA_SETTINGS)
