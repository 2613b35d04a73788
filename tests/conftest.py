"""Fixtures for a local Spark session and the scenarios that every job is tested against.

A test decorated with `tests.support.parametrize_jobs` runs once per scenario and receives the job's `result`
and the directory of its input `tables`. Small jobs are dominated by scheduling overhead, so all runs are
submitted up front to a bounded thread pool.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target

from ratemill import settings
from ratemill.jobs import get_all_jobs
from ratemill.session import start_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_landing_tables

SCENARIOS = ("sample", "awkward", "awkward_at_scale", "empty")
CONCURRENT_RUNS = 5
NO_SAMPLE_REASON = "TEST_DATA_DIR does not name a folder of sample tables"

# Force the large-table code paths on small inputs: no broadcast joins, salted keys, blocks and multiple buckets.
AT_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.SMALL_INPUT_BYTES.key: 0,
    settings.SKEW_THRESHOLD_ROWS.key: 3,
    settings.BYTES_PER_BUCKET.key: 8_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.session.timeZone": "America/New_York",
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that the sample scenario reads",
    )


@pytest.fixture(scope="session")
def spark():
    extra_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": 8,
        "spark.stage.maxConsecutiveAttempts": 30,
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tests", os.cpu_count(), extra_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    session = spark.newSession()
    for key, value in AT_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    return _sample_dir(pytestconfig) or pytest.skip(NO_SAMPLE_REASON)


def _sample_dir(config) -> str | None:
    data_dir = os.environ.get("TEST_DATA_DIR")
    return data_dir and str(Path(data_dir) / config.getoption("sample"))


@pytest.fixture(scope="session")
def scenario_dirs(pytestconfig, tmp_path_factory) -> dict[str, str | None]:
    edge_case_dir = write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    empty_dir = write_landing_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": _sample_dir(pytestconfig),
        "awkward": edge_case_dir,
        "awkward_at_scale": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session")
def runs(request, spark, spark_at_scale, scenario_dirs):
    jobs = get_all_jobs()

    def run_job(job_name: str, scenario: str) -> pa.Table:
        session = spark_at_scale if scenario.endswith("at_scale") else spark
        return jobs[job_name](session, scenario_dirs[scenario]).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    run_keys = dict.fromkeys(
        (params["job_name"], params["scenario"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(CONCURRENT_RUNS)
    yield {
        key: pool.submit(inheritable_thread_target(spark)(run_job), *key)
        for key in run_keys
        if scenario_dirs[key[1]]
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=SCENARIOS)
def scenario(request, scenario_dirs) -> str:
    return (
        request.param if scenario_dirs[request.param] else pytest.skip(NO_SAMPLE_REASON)
    )


@pytest.fixture
def tables(scenario, scenario_dirs) -> str:
    return scenario_dirs[scenario]


@pytest.fixture
def result(runs, job_name, scenario) -> pa.Table:
    return runs[job_name, scenario].result()
