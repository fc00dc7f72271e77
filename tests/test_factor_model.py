from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.jobs.upkeep import publish_recommendations
from reelkin.operators import recommenders
from reelkin.operators.als import blocks
from reelkin.operators.als.model import VECTOR_SCHEMA, AlsSettings, FactorModel
from reelkin.operators.als.ridge import solve_ridges
from reelkin.operators.als.training import Trainer, fit, rating_cells, with_new_users
from reelkin.operators.metrics import prediction_error
from reelkin.operators.splits import select_split, split_by_time
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df
from tests.planted import (
    LARGE_ID_OFFSET,
    assert_top_n_recommendations,
    assert_vectors_close,
    solve_ridge_factors,
    make_synthetic_ratings,
    collect_factors,
)
from tests.support import assert_same_rows, session_settings, table

SMALL_ALS_SETTINGS = AlsSettings(rank=4, reg=0.05, max_iter=6)
ROWS = make_synthetic_ratings() + [(LARGE_ID_OFFSET, 99, 5.0, 0)]
INVALID_ROWS = [
    (None, 1, 3.0, 0),
    (LARGE_ID_OFFSET, None, 3.0, 0),
    (LARGE_ID_OFFSET, 77, None, 0),
    (5, 1, np.nan, 0),
    (5, 2, np.inf, 0),
]
SEEN_PAIRS = {row[:2] for row in ROWS}


@pytest.fixture(scope="module")
def ratings(spark):
    return table(spark, "ratings", ROWS + INVALID_ROWS)


@pytest.fixture(scope="module")
def last_two_models(ratings):
    return Trainer(ratings).fit_all(
        [
            replace(SMALL_ALS_SETTINGS, max_iter=SMALL_ALS_SETTINGS.max_iter - 1),
            SMALL_ALS_SETTINGS,
        ]
    )


@pytest.fixture(scope="module")
def model(last_two_models):
    return last_two_models[1]


@pytest.fixture(scope="module")
def labeled(ratings):
    return materialize(split_by_time(ratings, min_ratings=20))


def test_each_als_half_step_matches_exact_ridge_solution(last_two_models):
    previous, current = last_two_models
    by_movie = [(movie, user, rating) for user, movie, rating, _ in ROWS]
    movies = solve_ridge_factors(
        by_movie, collect_factors(previous.users), SMALL_ALS_SETTINGS.reg
    )
    assert_vectors_close(collect_factors(current.movies), movies)
    assert_vectors_close(
        collect_factors(current.users),
        solve_ridge_factors([row[:3] for row in ROWS], movies, SMALL_ALS_SETTINGS.reg),
    )
    counts = Counter(
        key for user, movie, _, _ in ROWS for key in (("user", user), ("movie", movie))
    )
    assert {row[:2]: row.n_ratings for row in current.vectors().collect()} == counts


@pytest.mark.parametrize("alpha", [None, 1.0])
def test_splitting_hot_keys_does_not_change_factors(spark, ratings, alpha, monkeypatch):
    monkeypatch.setattr(blocks, "_PARTS_PER_SUM", 8)
    param_grid = [
        replace(SMALL_ALS_SETTINGS, max_iter=1),
        replace(SMALL_ALS_SETTINGS, rank=2, reg=0.3, max_iter=1),
    ]
    baseline_models = Trainer(ratings, alpha).fit_all(param_grid)
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 200}):
        split_models = Trainer(ratings, alpha).fit_all(param_grid)
    for actual, expected in zip(split_models, baseline_models):
        assert_vectors_close(
            collect_factors(actual.users), collect_factors(expected.users)
        )


@pytest.mark.parametrize(
    "alpha, limits",
    [
        (None, {"rowsPerTask": 20}),
        (1.0, {"rowsPerTask": 20}),
        (None, {"rowsPerTask": 200, "broadcastBytes": 0}),
        (1.0, {"rowsPerTask": 200, "broadcastBytes": 0}),
    ],
)
def test_broadcast_and_shuffle_plans_give_same_factors_with_split_hot_keys(
    spark, ratings, alpha, limits, monkeypatch
):
    monkeypatch.setattr(blocks, "_PARTS_PER_SUM", 8)
    param_grid = [
        replace(SMALL_ALS_SETTINGS, max_iter=1),
        replace(SMALL_ALS_SETTINGS, rank=2, reg=0.3, max_iter=1),
    ]
    baseline_models = Trainer(ratings, alpha).fit_all(param_grid)
    with session_settings(
        spark, {f"spark.reelkin.{name}": value for name, value in limits.items()}
    ):
        trainer = Trainer(ratings, alpha)
        split_models = trainer.fit_all(param_grid)
    assert all(layout.n_cut_ids for layout in trainer._layouts.values())
    for actual, expected in zip(split_models, baseline_models):
        assert_vectors_close(
            collect_factors(actual.users), collect_factors(expected.users)
        )


def test_movie_factors_are_broadcast_per_trial_when_users_exceed_broadcast_limit(spark):
    ratings = table(spark, "ratings", make_synthetic_ratings(n_users=300))
    param_grid = [
        replace(SMALL_ALS_SETTINGS, max_iter=2),
        replace(SMALL_ALS_SETTINGS, rank=2, max_iter=1),
    ]
    with session_settings(spark, {"spark.reelkin.broadcastBytes": 800}):
        trainer = Trainer(ratings)
        mixed_plan_models = trainer.fit_all(param_grid)
    assert [layout.by_broadcast for layout in trainer._layouts.values()] == [
        True,
        False,
    ]
    for actual, expected in zip(
        mixed_plan_models, Trainer(ratings).fit_all(param_grid)
    ):
        assert_vectors_close(
            collect_factors(actual.users), collect_factors(expected.users)
        )


def test_split_hot_movies_share_user_vectors_within_block(spark):
    ratings = spark.range(200_000).selectExpr(
        "id div 10 AS user_id", "pmod(hash(id), 50) AS movie_id", "3.0d AS rating"
    )
    cells = materialize(rating_cells(ratings))
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 10_000}):
        layout = blocks.BlockLayout.plan(cells, "movie")
    block_counts = (
        layout.place(cells)
        .groupBy("movie_block")
        .agg(F.count("*"), F.count_distinct("user_id"))
    )
    _, n_cells, n_vectors = np.array(block_counts.collect()).T
    assert (
        layout.n_cut_ids == 50
        and n_cells.max() < 6000
        and n_vectors.sum() < 0.15 * n_cells.sum()
    )


def test_factors_match_exact_solution_with_outlier_rating(spark):
    rows = [*ROWS, (LARGE_ID_OFFSET + 2, 0, 1e5, 0)]
    outlier_model = fit(
        table(spark, "ratings", rows), replace(SMALL_ALS_SETTINGS, max_iter=2)
    )
    expected = solve_ridge_factors(
        [row[:3] for row in rows],
        collect_factors(outlier_model.movies),
        SMALL_ALS_SETTINGS.reg,
    )
    assert_vectors_close(collect_factors(outlier_model.users), expected)


def test_ridge_solver_is_accurate_for_many_collinear_vectors():
    rng, n_cells = np.random.default_rng(1), 400_000
    fixed_factors = np.outer([1, 2, 3, 4, 5], rng.normal(size=20)).astype(np.float32)
    factor_indices = rng.integers(0, 5, n_cells)
    weights = np.ones(n_cells, np.float32)
    targets = np.float32(factor_indices + 1)
    reg = np.array([[0.05 * n_cells]])
    design = fixed_factors[factor_indices].astype(float)
    expected = np.linalg.solve(design.T @ design + reg * np.eye(20), design.T @ targets)
    solutions = solve_ridges(
        fixed_factors, np.array([n_cells]), factor_indices, weights, targets, reg
    )
    np.testing.assert_allclose(solutions[0], expected, atol=1e-5)


def test_implicit_feedback_treats_unrated_pairs_as_low_confidence_zeros(ratings):
    implicit_model = Trainer(ratings, implicit_alpha=1.0).fit(
        replace(SMALL_ALS_SETTINGS, max_iter=2)
    )
    rated_pairs = {row[:2] for row in ROWS + INVALID_ROWS if None not in row[:2]}
    movies = collect_factors(implicit_model.movies)
    expected = {}
    design = np.array(list(movies.values()))
    for user in {user for user, _ in rated_pairs}:
        is_rated = np.array([(user, movie) in rated_pairs for movie in movies])
        gram = design.T @ (
            design * (1 + is_rated)[:, None]
        ) + SMALL_ALS_SETTINGS.reg * is_rated.sum() * np.eye(SMALL_ALS_SETTINGS.rank)
        expected[user] = np.linalg.solve(gram, design.T @ (2 * is_rated))
    assert_vectors_close(collect_factors(implicit_model.users), expected)


def test_predict_returns_dot_products_and_drops_cold_start_rows(
    spark, model, either_limits
):
    rows = table(
        spark,
        "ratings",
        [(LARGE_ID_OFFSET + 1, 0, 1.0, 1)] * 1500
        + [(LARGE_ID_OFFSET, 12345, 1.0, 1), (1, 0, 1.0, 1), INVALID_ROWS[0]],
    )
    score = float(
        collect_factors(model.users)[LARGE_ID_OFFSET + 1]
        @ collect_factors(model.movies)[0]
    )
    assert_same_rows(
        model.predict(rows), [(LARGE_ID_OFFSET + 1, 0, 1.0, 1, score)] * 1500
    )


def test_recommend_returns_top_n_or_all_remaining_movies(model, ratings, either_limits):
    users = collect_factors(model.users)
    movies = collect_factors(model.movies)
    assert_top_n_recommendations(model.recommend(10).collect(), users, movies, 10)
    assert_top_n_recommendations(
        model.recommend(10, exclude=ratings).collect(), users, movies, 10, SEEN_PAIRS
    )


def test_similar_movies_returns_nearest_neighbors_by_cosine_similarity(
    spark, model, either_limits
):
    zero_vector_model = replace(
        model,
        movies=model.movies.union(
            create_local_df(spark, [(500, 1, [0.0] * 4)], VECTOR_SCHEMA)
        ),
    )
    unit_vectors = {
        movie: vector / (np.linalg.norm(vector) or 1)
        for movie, vector in collect_factors(zero_vector_model.movies).items()
    }
    neighbor_rows = [
        (row.movie_id, rank, *entry)
        for row in zero_vector_model.similar_movies(5).collect()
        for rank, entry in enumerate(zip(row.neighbors, row.similarities), 1)
    ]
    assert_top_n_recommendations(
        neighbor_rows,
        unit_vectors,
        unit_vectors,
        5,
        {(movie, movie) for movie in unit_vectors},
    )


def test_new_users_are_folded_in_using_trained_movie_factors(spark, model):
    rows = [
        (1, 0, 5.0, 0),
        (1, 0, 4.0, 0),
        (1, 1, 1.0, 0),
        (1, 12345, 3.0, 0),
        (2, 12345, 3.0, 0),
    ]
    expected = solve_ridge_factors(
        [row[:3] for row in rows], collect_factors(model.movies), SMALL_ALS_SETTINGS.reg
    )
    assert_vectors_close(
        collect_factors(with_new_users(model, table(spark, "ratings", rows)).users),
        expected,
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path))
    model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert loaded.settings == SMALL_ALS_SETTINGS
    assert_same_rows(loaded.vectors(), model.vectors())
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))


def test_light_user_predictions_outperform_mean_baseline(spark):
    ratings = table(spark, "ratings", make_synthetic_ratings(n_users=90))
    predictions = recommenders.predict_light_users(
        ratings, SMALL_ALS_SETTINGS, min_ratings=40
    ).collect()
    assert set(Counter(row.user_id for row in predictions).values()) == {6}
    assert np.std([row.prediction - row.rating for row in predictions]) < 0.5 * np.std(
        [row.rating for row in predictions]
    )


def test_recommendations_are_published_for_every_user(spark, ratings, tmp_path):
    movies = table(spark, "movies", [(0, "Zero", None)])
    published = publish_recommendations(
        ratings, movies, str(tmp_path), replace(SMALL_ALS_SETTINGS, max_iter=1), 3, 20
    ).collect()
    user_counts = Counter(row[0] for row in ROWS + INVALID_ROWS if row[0] is not None)
    movie_counts = Counter(
        movie for user, movie, _, _ in ROWS if user_counts[user] >= 20
    )
    seen = {row[:2] for row in ROWS + INVALID_ROWS}
    assert Counter(row.user_id for row in published) == dict.fromkeys(user_counts, 3)
    for row in published:
        assert (row.user_id, row.movie_id) not in seen and row.title == (
            "Zero" if row.movie_id == 0 else None
        )
        assert row.source == ("als" if user_counts[row.user_id] >= 20 else "popularity")
        if row.source == "popularity":
            unseen = sorted(
                (-count, movie)
                for movie, count in movie_counts.items()
                if (row.user_id, movie) not in seen
            )
            assert (-row.score, row.movie_id) == unseen[row.rank - 1]
