"""Neighborhood recommender tests on synthetic data with similar users, duplicate histories and constant ratings."""

from __future__ import annotations

import random

import pytest

from reelkin.operators.neighborhoods import recommend_item_based, twin_prediction_errors
from reelkin.plans import neighborhoods
from reelkin.sources.tables import create_local_df
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, connect_duckdb, session_settings, table


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(3)
    path = tmp_path_factory.mktemp("twins")

    def make_history(first_movie, rating_fn):
        movies = rng.sample(range(first_movie, first_movie + 520), 490)
        return [
            (movie, rating_fn(movie), ts)
            for ts, movie in enumerate(movies + movies[:10])
        ]

    def sample_rating(movie):
        return movie % 4 + rng.choice([0.5, 1.0])

    histories = [
        make_history(0, sample_rating),
        make_history(20, sample_rating),
        make_history(400, sample_rating),
        make_history(0, lambda movie: 5.0 - movie % 4),
    ]
    histories += [make_history(10, sample_rating)] * 3 + [
        make_history(0, lambda _: 3.0)
    ] * 2
    histories += [
        [
            (movie, rating if ts >= 400 else None, ts)
            for movie, rating, ts in make_history(0, sample_rating)
        ]
    ]
    write_tables(
        path,
        {
            "ratings": [
                (user, *row) for user, rows in enumerate(histories) for row in rows
            ]
        },
    )
    return str(path)


def test_twin_predictions_match_sql_and_log_rmse(spark, folder, either_limits, caplog):
    caplog.set_level("INFO", "reelkin")
    predictions = neighborhoods.twin_rating_predictions(spark, folder).collect()
    assert_same_rows(
        predictions,
        connect_duckdb(folder)
        .sql(neighborhoods.TWIN_RATING_PREDICTIONS_SQL)
        .fetchall(),
    )
    assert {row.user_id for row in predictions if row.n_twins} == {0, 1, 4, 5, 6}
    assert caplog.text.count("rmse_with_twin") == 2


def test_prediction_errors_are_reported_with_and_without_twins(spark):
    rows = [("val", 3.0, 0, 4.0), ("val", 1.0, 2, 8.0), ("val", 1.0, 0, None)]
    predictions = create_local_df(
        spark, rows, "split string, rating double, n_twins bigint, prediction double"
    )
    assert_same_rows(
        twin_prediction_errors(predictions),
        [("val", 2, 5.0, 1, 7.0), ("test", 0, None, 0, None)],
    )


def test_item_based_recommendations_match_sql_and_log_ranking_metrics(
    spark, folder, caplog
):
    caplog.set_level("INFO", "reelkin")
    expected = (
        connect_duckdb(folder)
        .sql(neighborhoods.MOVIE_NEIGHBOR_RECOMMENDATIONS_SQL)
        .fetchall()
    )
    assert_same_rows(
        neighborhoods.movie_neighbor_recommendations(spark, folder), expected
    )
    assert expected and "ndcg_at_k" in caplog.text


def test_item_based_broadcast_plan_avoids_explode_and_matches_join_plan(spark):
    rng = random.Random(4)
    rows = [
        (user, movie, 3.0, 0)
        for user in range(40)
        for movie in rng.sample(range(-5, 25), rng.randint(1, 9))
    ]
    rows += [(50, 99, 3.0, 0), *((51, movie, 3.0, 0) for movie in range(-5, 25))]
    recs = recommend_item_based(table(spark, "ratings", rows), n=5, n_neighbors=4)
    assert "Generate" not in recs._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in recs._jdf.queryExecution().optimizedPlan().toString()
    with session_settings(spark, {"spark.reelkin.broadcastBytes": 0}):
        assert_same_rows(
            recs,
            recommend_item_based(table(spark, "ratings", rows), n=5, n_neighbors=4),
        )
