"""Fixtures for Spark sessions, test datasets and shared job runs."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.sql import Row, SparkSession

from roadledger import Output, build_session
from roadledger.catalog import find_jobs
from roadledger.operators.groups import GROUP_ROWS_SETTING
from tests.support.tables import write_dataset
from tests.support.tangled import write_fuzz_dataset

# On tiny tables, the overhead of the optimizing JIT compiler outweighs its benefit.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@dataclass(frozen=True)
class JobRun:
    """The result of a completed job run."""

    job: str
    folder: str
    rows: list[Row]
    output: Output


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Rome",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """Create a session that treats groups of over 40 rows as too large for one task."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "40")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, fuzz and empty datasets, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    generated_dir = tmp_path_factory.mktemp("data")
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "larger": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "tangled": write_fuzz_dataset(generated_dir / "tangled"),
        "empty": write_dataset(generated_dir / "empty"),
    }


@pytest.fixture
def dataset(tmp_path):
    """Return a factory that writes the given rows to a dataset directory and returns its path."""
    return partial(write_dataset, tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def runs(request, spark, slicing_spark, folders, tmp_path_factory):
    """Submit each distinct (job, dataset) run needed by the selected tests to a thread pool."""
    jobs = find_jobs()
    root = tmp_path_factory.mktemp("runs")

    def run_job(job: str, dataset_name: str) -> JobRun:
        session = slicing_spark if dataset_name == "tangled" else spark
        out_path = str(root / f"{job}-{dataset_name}")
        options = (
            {"out_dir": out_path} if "out_dir" in jobs[job].__annotations__ else {}
        )
        rows = jobs[job](session, folders[dataset_name], **options).collect()
        return JobRun(job, folders[dataset_name], rows, Output(session, out_path))

    tests = (item for item in request.session.items if "run" in item.fixturenames)
    run_keys = dict.fromkeys(item.callspec.params["run"] for item in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {key: pool.submit(run_job, *key) for key in run_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, runs) -> JobRun:
    """Wait for and return the job run specified by the test's ``runs`` marker."""
    return runs[request.param].result()


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "runs(*jobs, on): test each job's run on each data set"
    )


def pytest_generate_tests(metafunc):
    if mark := metafunc.definition.get_closest_marker("runs"):
        run_keys = [
            (job, dataset_name)
            for job in mark.args
            for dataset_name in mark.kwargs.get("on", ["tangled"])
        ]
        metafunc.parametrize("run", run_keys, indirect=True, ids="-".join)
