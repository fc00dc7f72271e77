"""Tests that jobs return the same rows under repeated executor loss."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from reelkin.operators.als.model import AlsSettings
from reelkin.operators.als.training import fit
from reelkin.operators.baselines import fit_biases
from reelkin.operators.quality import with_verdicts
from reelkin.operators.splits import split_at_random
from reelkin.plans.shared import load_ratings
from tests.support import assert_same_rows, session_settings

SKEW_SETTINGS = {"spark.reelkin.rowsPerTask": 1000, "spark.reelkin.broadcastBytes": 0}

JOBS = {
    "hot split": (split_at_random, SKEW_SETTINGS),
    "salted join": (
        lambda ratings: with_verdicts(
            ratings, ratings.sparkSession.range(50).toDF("movie_id")
        ),
        SKEW_SETTINGS,
    ),
    "biases": (lambda ratings: fit_biases(ratings, passes=4), {}),
    "factors": (
        lambda ratings: fit(ratings, AlsSettings(rank=3, max_iter=3)).vectors(),
        {},
    ),
}

MIN_STAGE_RETRIES = 6


@contextmanager
def simulate_executor_loss(spark, job_group):
    """Repeatedly invalidate all shuffle output and cached blocks. Yield a function that counts stage retries."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    scheduler = sc._jsc.sc().dagScheduler()
    block_manager = sc._jsc.sc().env().blockManager()
    tracker = sc.statusTracker()

    def count_retries():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
        return sum(
            info.currentAttemptId
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    def inject_failures():
        # Only a mid-stage failure triggers a retry, and infrequent failures can miss short stages.
        while (
            not stop_event.wait(0.3 if count_retries() else 0.03)
            and count_retries() < MIN_STAGE_RETRIES
        ):
            scheduler.workerRemoved(
                "worker", block_manager.blockManagerId().host(), "lost on purpose"
            )
            for rdd_id in list(sc._jsc.getPersistentRDDs().keys()):
                block_manager.master().removeRdd(rdd_id, False)

    failure_thread = threading.Thread(target=inject_failures)
    sc.setJobGroup(job_group, "runs while executors are lost")
    failure_thread.start()
    try:
        yield count_retries
    finally:
        stop_event.set()
        failure_thread.join()
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_executor_loss(spark, awkward_folder, name):
    job, settings = JOBS[name]
    ratings = load_ratings(spark, awkward_folder)
    with session_settings(spark, settings):
        expected = job(ratings).collect()
        with simulate_executor_loss(spark, name) as count_retries:
            for _ in range(10):
                assert_same_rows(job(ratings), expected)
                if count_retries():
                    return
    pytest.fail("no stage had to run again")
