"""Tests that the recommenders scale by adding tasks, keeping rows per task bounded to avoid spills."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from reelkin.operators import splits
from reelkin.operators.als.blocks import BlockLayout
from reelkin.operators.als.model import VECTOR_SCHEMA, AlsSettings, FactorModel
from reelkin.operators.als.training import Trainer
from reelkin.operators.skew import salted_join
from reelkin.plans import factors, twins
from reelkin.plans.shared import load_ratings
from reelkin.sources.tables import create_local_df
from tests.awkward_tables import write_tables
from tests.support import session_settings, capture_stage_metrics

ROWS_PER_TASK = 5000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

QUERIES = [
    factors.als_predict_held_out,
    factors.als_recommend,
    factors.als_evaluation,
    factors.als_tune_and_evaluate,
    factors.als_grid_search,
    factors.recommendations_with_fallback,
    factors.als_predict,
    factors.als_fit,
    factors.als_factors,
    factors.als_fold_in_users,
    factors.seen_exclusion_comparison,
    factors.als_recommend_all_users,
    factors.als_recommend_unseen,
    factors.model_comparison,
    factors.als_similar_movies,
    factors.als_implicit_recommendations,
    twins.twin_recommendations,
    factors.full_study_run,
]


@pytest.fixture
def session(spark):
    """Yield a session with too few shuffle partitions for its input."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with session_settings(
        spark, {"spark.reelkin.rowsPerTask": ROWS_PER_TASK, SHUFFLE_PARTITIONS_KEY: 1}
    ):
        yield spark
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic ratings for 40 active users and 600 light users, and return the directory."""
    folder = tmp_path_factory.mktemp("many")
    sizes = [500] * 40 + [20] * 600
    ratings = [
        (user, (3 * user + n) % 700, 1.0 + n % 5, n)
        for user, size in enumerate(sizes)
        for n in range(size)
    ]
    feed = [
        (user, user, 300, "rate", 3.0, 1000, datetime(2025, 1, 1)) for user in range(40)
    ]
    write_tables(folder, {"ratings": ratings, "rating_feed": feed})
    return str(folder)


def assert_tasks_are_bounded(stages):
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 1.5 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("query", QUERIES)
def test_all_stages_respect_rows_per_task_limit(session, folder, monkeypatch, query):
    fit_all = Trainer.fit_all

    def fit_single_iteration(trainer, param_grid):
        """Run only one iteration, since every iteration has the same stages."""
        return fit_all(
            trainer, [replace(settings, rank=2, max_iter=1) for settings in param_grid]
        )

    monkeypatch.setattr(Trainer, "fit_all", fit_single_iteration)
    with capture_stage_metrics(session) as stages:
        assert query(session, folder).toArrow().num_rows
    assert_tasks_are_bounded(stages)


def test_time_split_respects_rows_per_task_limit(session, folder):
    with capture_stage_metrics(session) as stages:
        assert (
            splits.split_by_time(load_ratings(session, folder)).toArrow().num_rows
            == 20_000
        )
    assert_tasks_are_bounded(stages)


def test_random_split_respects_rows_per_task_limit(session, folder):
    with capture_stage_metrics(session) as stages:
        assert (
            splits.split_at_random(load_ratings(session, folder)).toArrow().num_rows
            == 20_000
        )
    assert_tasks_are_bounded(stages)


def test_block_count_is_multiple_of_core_count(session):
    n_cores = session.sparkContext.defaultParallelism
    cells = session.range((n_cores + 1) * ROWS_PER_TASK // 2).selectExpr(
        "id div 10 AS user_id", "id % 10 AS movie_id"
    )
    assert BlockLayout.plan(cells, "user", by_broadcast=True).n_blocks == 2 * n_cores


def test_predict_computes_exact_dot_products_without_higher_order_functions(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(20, 200)).astype(np.float32).tolist()
    )
    factors_df = create_local_df(
        spark, [(n, 1, vector) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    pairs = spark.range(400).selectExpr("id div 20 AS user_id", "id % 20 AS movie_id")
    predictions = FactorModel(factors_df, factors_df, AlsSettings(rank=200)).predict(
        pairs
    )
    expected = np.zeros((20, 20))
    for component in np.array(vectors).T:
        expected += np.outer(component, component)
    assert [
        row.prediction for row in sorted(predictions.collect())
    ] == expected.ravel().tolist()
    assert (
        "lambdafunction"
        not in predictions._jdf.queryExecution().optimizedPlan().toString()
    )


def test_salted_join_adds_tasks_when_shuffle_partitions_are_too_few(session, folder):
    users = session.range(640).selectExpr("id AS user_id", "-id AS value")
    with capture_stage_metrics(session) as stages:
        joined = salted_join(
            load_ratings(session, folder), users, ["user_id"]
        ).toArrow()
    assert (
        len(joined) == 32_000
        and (joined["value"].to_numpy() == -joined["user_id"].to_numpy()).all()
    )
    assert_tasks_are_bounded(stages)


def test_rating_cells_are_shuffled_to_blocks_in_batches(spark, folder):
    trainer = Trainer(load_ratings(spark, folder))
    with capture_stage_metrics(spark) as stages:
        model = trainer.fit(AlsSettings(rank=2, max_iter=1))
    assert sum(row.n_ratings for row in model.vectors().collect()) == 2 * 32_000
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 4 * 2 * 32_000


@pytest.mark.parametrize("own_limit", [None, "100000"])
def test_arrow_batches_are_sized_by_row_count_unless_session_sets_byte_limit(
    spark, folder, monkeypatch, own_limit
):
    original_problems = BlockLayout.problems
    observed_limits = []

    def record_batch_limit(layout, blocked_cells):
        observed_limits.append(spark.conf.get(BATCH_BYTES_KEY))
        return original_problems(layout, blocked_cells)

    monkeypatch.setattr(BlockLayout, "problems", record_batch_limit)
    with session_settings(spark, {BATCH_BYTES_KEY: own_limit} if own_limit else {}):
        Trainer(load_ratings(spark, folder)).fit(AlsSettings(rank=2, max_iter=1))
        assert spark.conf.get(BATCH_BYTES_KEY, None) == own_limit
    assert observed_limits == [own_limit or str(2**31 - 1)] * 2


@pytest.mark.parametrize(
    "query",
    [
        factors.als_recommend_all_users,
        factors.als_recommend_unseen,
        factors.model_comparison,
        factors.als_similar_movies,
    ],
)
def test_shuffled_rows_per_stage_do_not_exceed_active_user_ratings(
    spark, folder, monkeypatch, query
):
    fit_all = Trainer.fit_all
    monkeypatch.setattr(
        Trainer,
        "fit_all",
        lambda trainer, _: fit_all(trainer, [AlsSettings(rank=2, max_iter=2)]),
    )
    with capture_stage_metrics(spark) as stages:
        assert query(spark, folder).toArrow().num_rows
    assert max(stage.shuffleWriteRecords() for stage in stages) == 20_000
