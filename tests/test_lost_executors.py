"""Fault tolerance tests that simulate executor loss by repeatedly removing shuffle output and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from lakegrade.jobs import JOBS
from tests.support import assert_same_rows, collect_dicts

# Spark aborts a stage after four failed attempts.
EXECUTOR_LOSS_COUNT = 3

MULTI_STEP_JOBS = [
    "quality_run",
    "customer_360",
    "inject_duplicates",
    "search_chunks",
    "stream_duplicate_customers",
]


@contextmanager
def losing_executors(spark, every_seconds):
    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    stop_event = threading.Event()

    def simulate_executor_loss():
        map_output_tracker.removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, False)

    def simulate_periodic_losses():
        for _ in range(EXECUTOR_LOSS_COUNT):
            if not stop_event.wait(every_seconds):
                simulate_executor_loss()

    thread = threading.Thread(target=simulate_periodic_losses)
    thread.start()
    try:
        yield simulate_executor_loss
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", MULTI_STEP_JOBS)
def test_results_are_unchanged_after_executor_loss(spark, sample_dir, name):
    expected = collect_dicts(JOBS[name](spark, sample_dir))
    with losing_executors(spark, every_seconds=0.6) as simulate_executor_loss:
        result_df = JOBS[name](spark, sample_dir)
        simulate_executor_loss()
        actual = collect_dicts(result_df)
    assert_same_rows(actual, expected)
