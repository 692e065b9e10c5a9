import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lendhall import build_session
from tests.odd_library import generate_edge_case_tables
from tests.support import write_data_folder

# Tests run many tiny queries, so tune for startup and planning time rather than throughput.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.wholeStage": os.environ.get("TEST_WHOLE_STAGE_CODEGEN", "false"),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "5",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "400",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=400m"
    ),
    # Use a time zone with daylight saving time, which must not affect any result.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Keep even tiny tables spread over several shuffle partitions, as large ones would be."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
