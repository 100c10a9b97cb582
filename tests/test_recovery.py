"""Tests that jobs return the same result after losing executor shuffle and cache data mid-run."""

import threading
from contextlib import contextmanager

import pytest

from corpusmill.jobs import JOBS
from tests.support import assert_same_rows, collect_rows

# Spark aborts a stage after four consecutive failed attempts.
N_EXECUTOR_LOSSES = 3


@contextmanager
def simulate_executor_loss(spark, jobs_between_losses):
    """Drop all shuffle output and cached blocks every ``jobs_between_losses`` Spark jobs."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    scheduler = sc._jsc.sc().dagScheduler()
    stop_event, losses = threading.Event(), []

    def inject_losses():
        last_job_count = scheduler.numTotalJobs()
        while len(losses) < N_EXECUTOR_LOSSES and not stop_event.wait(0.005):
            if scheduler.numTotalJobs() >= last_job_count + jobs_between_losses:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs().keys():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                last_job_count = scheduler.numTotalJobs()
                losses.append(last_job_count)

    thread = threading.Thread(target=inject_losses)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("name", "jobs_between_losses"),
    [
        ("clean_aggressive", 2),
        ("build_batch_prompts", 3),
        ("seed_pool_test_split", 3),
        ("import_reviews", 4),
        ("top_features", 10),
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, small_data, name, jobs_between_losses
):
    expected = collect_rows(JOBS[name](spark, small_data))
    with simulate_executor_loss(spark, jobs_between_losses) as losses:
        actual = collect_rows(JOBS[name](spark, small_data))
    assert losses
    assert_same_rows(actual, expected)
