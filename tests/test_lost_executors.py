"""Check that job results are unchanged when shuffle outputs are repeatedly dropped to simulate executor loss."""

import threading

import pytest

from ratemill import crosscheck
from ratemill.jobs import get_all_jobs
from tests.plain_model import get_reference_model
from tests.support import assert_same_rows, run_sql

SECONDS_BETWEEN_LOSSES = 0.7
NUM_EXECUTOR_LOSSES = 25


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by unregistering its shuffle outputs. In local mode, one executor holds all of them."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if stop_event.wait(SECONDS_BETWEEN_LOSSES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "backfill_all_sources",
        "payload_versions",
        "rate_store_upsert",
        "stream_rate_board",
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark_at_scale, scenario_dirs, losing_shuffles, name
):
    landing_dir = scenario_dirs["awkward"]
    result = get_all_jobs()[name](spark_at_scale, landing_dir).toArrow()
    has_sql = name in crosscheck.list_query_names()
    expected = (
        run_sql(landing_dir, crosscheck.load_query(name))
        if has_sql
        else getattr(get_reference_model(landing_dir), name)()
    )
    assert_same_rows(result, expected)
