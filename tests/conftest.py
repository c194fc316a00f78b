import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyglass.__main__ import SPARK_CONFIG
from tallyglass.operators.documents import POSTINGS_SETTING
from tallyglass.plans.neighbours import TILE_SETTING
from tallyglass.plans.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Short runs of many different plans are faster without the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task limits so that small tables use the query plans meant for large, skewed ones."""
    with settings(
        spark,
        {
            HOT_KEY_SETTING: 3,
            TILE_SETTING: 12,
            POSTINGS_SETTING: 700,
            BROADCAST_SETTING: 10,
        },
    ):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with the default limits and again with ``tiny_tasks``."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")
