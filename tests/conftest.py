"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from fundsieve.scratch import materialize
from fundsieve.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: thousands of tiny jobs never amortize its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(request, folder):
    """Return the data directory from the fixture named by the test's ``folder`` parameter."""
    return request.getfixturevalue(folder)


@pytest.fixture(scope="module")
def started_jobs(spark, request):
    """Run the jobs for a module's tests concurrently, since each one leaves most cores idle."""

    def run_job(job, path):
        return materialize(job(spark, path))

    tests = (test for test in request.session.items if test.module is request.module)
    test_params = [
        test.callspec.params for test in tests if "result" in test.fixturenames
    ]
    paths = {p["folder"]: request.getfixturevalue(p["folder"]) for p in test_params}
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (p["job"], p["folder"]): pool.submit(run_job, p["job"], paths[p["folder"]])
        for p in test_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, folder):
    """Return the job output for a test parametrized with ``job`` and ``folder``."""
    return started_jobs[job, folder].result()


@pytest.fixture
def configure(spark):
    """Provide a function that sets ``spark.sql`` options for the duration of one test."""
    changed_options = []

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            spark.conf.set(f"spark.sql.{name}", value)
            changed_options.append(name)

    yield set_options
    for name in changed_options:
        spark.conf.unset(f"spark.sql.{name}")


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate a cluster by disabling AQE partition coalescing and automatic broadcast joins."""
    configure(
        {
            "adaptive.coalescePartitions.enabled": "false",
            "autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def intermediates(monkeypatch):
    """Capture every DataFrame written as an intermediate table during a test, keyed by path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return dfs_by_path
