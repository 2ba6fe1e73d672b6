"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import messy_tables
from tests.lines import create_raw_df
from tillmart.operators.cleaning import clean_transactions
from tillmart.session import build_session
from tillmart.sources import files

pytest.register_assert_rewrite("tests.comparison")

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.shuffle.partitions": "8",
        },
    )


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables in {scale}.", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a directory of small tables with many nulls, ties, duplicates and unusual strings."""
    data_dir = tmp_path_factory.mktemp("messy")
    messy_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture
def clean_of(spark) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a cleaned DataFrame from raw invoice line tuples."""
    return lambda lines: clean_transactions(create_raw_df(spark, lines))


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that injects and expects a job failure just before a table commit."""

    @contextmanager
    def inject_commit_failure(table: str) -> Iterator[None]:
        original_write_marker = files.write_marker

        def failing_write_marker(spark, path, text, replace=False):
            if f"/{table}/_versions/" in path:
                raise OSError("stopped for the test")
            original_write_marker(spark, path, text, replace)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(files, "write_marker", failing_write_marker)
            yield

    return inject_commit_failure


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is staged or written after this fixture is set up."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable auto-broadcast joins and AQE partition coalescing to mimic plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
