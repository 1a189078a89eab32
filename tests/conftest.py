import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from civiscope.operators.skew import IN_MEMORY_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from civiscope.plans.incidents.bunching import SWEPT_BUSES_SETTING
from civiscope.session import build_session
from tests import odd_city
from tests.live import LiveRun
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a non-UTC session, since results must not depend on the session time zone."""
    session = build_session(
        "tests",
        local_cores=4,
        settings={
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd_city"), **odd_city.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_city"))


@pytest.fixture
def sliced(spark) -> Iterator[None]:
    """Treat keys with over an eighth of the rows as hot, and groups of over 60 rows as large."""
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with settings(
        spark,
        {MIN_HOT_ROWS_SETTING: "1", IN_MEMORY_ROWS_SETTING: "60", partitions_key: "12"},
    ):
        yield


@pytest.fixture(params=["given", "odd"])
def data_dir(request) -> str:
    """Provide standard data for the default code path and edge-case data for the hot-key path."""
    if request.param == "given":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("sliced")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def tiny_arrow_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size to exercise state carried across batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture(params=["1000", "0"], ids=["swept", "joined"])
def each_bunching_method(request, spark, tiny_arrow_batches) -> Iterator[None]:
    with settings(spark, {SWEPT_BUSES_SETTING: request.param}):
        yield


@pytest.fixture
def live(spark, tmp_path) -> Callable[..., LiveRun]:
    return partial(LiveRun, spark, tmp_path)
