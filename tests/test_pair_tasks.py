"""Tests that pair comparisons scale by adding tasks, keeping rows per task bounded as ratings grow."""

from __future__ import annotations

import pytest

from reelkin.operators.pairs import PairComparison
from tests.support import session_settings, capture_stage_metrics

ROWS_PER_TASK = 2000


@pytest.mark.parametrize(
    "measure", [PairComparison.jaccard_estimates, PairComparison.co_ratings]
)
def test_all_stages_respect_rows_per_task_limit(spark, measure):
    ratings = spark.range(30_000).selectExpr(
        "id div 100 AS user_id", "id % 100 AS movie_id", "3.0d AS rating"
    )
    pairs = spark.range(299).selectExpr("id AS user_1", "id + 1 AS user_2")
    with session_settings(
        spark, {"spark.reelkin.rowsPerTask": ROWS_PER_TASK}
    ), capture_stage_metrics(spark) as stages:
        assert (
            len({row[:2] for row in measure(PairComparison(pairs, ratings)).collect()})
            == 299
        )
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 1.5 * ROWS_PER_TASK
    )
