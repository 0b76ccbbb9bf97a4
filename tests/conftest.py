"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lapsewise.session import build_session
from tests import awkward_data

# Test queries are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
    }
    session = build_session("lapsewise-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write_data_dir(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_data.SCHEMAS, [])
    )


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run all selected cases of a parametrised test concurrently; each case then waits for its own result.

    On inputs this small, single-threaded query planning dominates the runtime, so several jobs can run in parallel.
    """
    futures = {}

    def get_result(test_item, check_fn):
        for item in request.session.items:
            if item.function is test_item.function and item not in futures:
                futures[item] = executor.submit(check_fn, **item.callspec.params)
        return futures[test_item].result()

    executor = ThreadPoolExecutor(6)
    yield get_result
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch, settings) -> list[str]:
    """Capture the physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    settings({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
