import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from scaletrend import session_builder
from tests.awkward_snapshot import generate_edge_case_tables
from tests.builders import LocalDeployment, write_snapshot
from tests.metering import QueryMetrics, metered


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("scaletrend tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone far from UTC so that code that depends on the session time zone fails.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # The tests run thousands of tiny stages, so compilation takes longer than execution.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a snapshot of about 300 subjects."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a snapshot of about 3,000 subjects, for models whose evaluation needs a larger sample."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def site(spark: SparkSession, tmp_path) -> LocalDeployment:
    return LocalDeployment(spark, tmp_path)


@pytest.fixture
def spark_settings(spark: SparkSession):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        settings = {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            **settings,
        }
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in reversed(original_settings.items()):
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def meter(
    spark: SparkSession, spark_settings, tmp_path_factory: pytest.TempPathFactory
):
    """Return a context manager that collects job metrics, with auto-broadcast disabled to simulate large tables."""

    @contextmanager
    def collect_metrics() -> Iterator[QueryMetrics]:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with spark_settings(settings), metered(
            spark, tmp_path_factory.mktemp("events")
        ) as metrics:
            yield metrics

    return collect_metrics
