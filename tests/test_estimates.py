"""Tests that check sketches, sampling and clustering against exact computations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelkin.operators.pairs import _sample_index_pairs, sample_random_pairs
from reelkin.operators.tastes import fill_empty_clusters, cluster_users_by_genre
from reelkin.plans import activity, catalog, pairs
from reelkin.sources.tables import create_local_df
from tests.support import assert_same_rows, connect_duckdb, load_user_movie_sets, table


def test_quantiles_are_observed_counts_within_rank_tolerance(spark, medium_folder):
    rows = activity.user_activity_quantiles(spark, medium_folder).collect()
    assert len(rows) == 16
    for entity in ("user", "movie"):
        sql = f"SELECT count(*) FROM ratings WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id ORDER BY 1"
        counts = np.ravel(connect_duckdb(medium_folder).sql(sql).fetchall())
        for row in (row for row in rows if row.entity == entity):
            rank_errors = np.abs(
                np.flatnonzero(counts == row.n_ratings)
                + 1
                - len(counts) * row.percentile / 100
            )
            assert (
                row.n_entities == len(counts)
                and rank_errors.min() <= 0.001 * len(counts) + 1
            )


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_audience_estimates_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = "SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings WHERE movie_id NOTNULL GROUP BY 1 ORDER BY 1"
    exact = np.array(connect_duckdb(folder).sql(sql).fetchall())
    estimated = np.array(
        sorted(activity.movie_audience_approx(spark, folder).collect())
    )
    assert (estimated[:, :2] == exact[:, :2]).all()
    assert (
        np.abs(estimated[:, 2] - exact[:, 2]) <= np.maximum(1, 0.05 * exact[:, 2])
    ).all()


@pytest.mark.parametrize("folder", ["medium_folder", "awkward_folder"])
def test_jaccard_estimates_are_within_tolerance_and_exact_for_identical_sets(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    sql = f"SELECT user_1, user_2, jaccard FROM ({pairs.PAIR_OVERLAP_SQL}) WHERE least(n_movies_1, n_movies_2) > 0"
    exact = sorted(connect_duckdb(folder).sql(sql).fetchall())
    estimated = sorted(pairs.pair_jaccard_estimates(spark, folder).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    errors = np.abs(
        [estimate[2] - expected[2] for estimate, expected in zip(estimated, exact)]
    )
    assert errors.max() <= 0.08 and errors.mean() <= 0.025
    assert all(
        estimate[2] == 1
        for estimate, expected in zip(estimated, exact)
        if expected[2] == 1
    )


def test_index_pairs_are_sampled_uniformly():
    counts = Counter(
        tuple(pair)
        for seed in range(3000)
        for pair in _sample_index_pairs(5, 7, random.Random(seed))
    )
    assert set(counts) == set(combinations(range(1, 6), 2))
    assert all(2000 < count < 2200 for count in counts.values())


@pytest.mark.parametrize("n_users", [0, 1, 2, 14])
def test_sampling_small_population_returns_all_pairs(spark, n_users):
    assert_same_rows(
        sample_random_pairs(spark.range(n_users).toDF("user_id")),
        list(combinations(range(n_users), 2)),
    )


def test_random_pairs_are_distinct_deterministic_and_evenly_distributed(spark):
    users = spark.range(10_000).toDF("user_id")
    sample = set(sample_random_pairs(users).collect())
    assert len(sample) == 100 and all(user_1 < user_2 for user_1, user_2 in sample)
    assert 60 <= sum(user < 5000 for pair in sample for user in pair) <= 140
    assert set(sample_random_pairs(users.repartition(3)).collect()) == sample
    assert not set(sample_random_pairs(users, seed=1).collect()) & sample


@pytest.mark.parametrize(
    ("query", "min_ratings"), [(pairs.random_user_pairs, 1), (pairs.random_pairs, 2500)]
)
def test_control_pairs_are_sampled_from_eligible_users(
    spark, medium_folder, query, min_ratings
):
    sample = set(query(spark, medium_folder).collect())
    assert len(sample) == 100 and sample <= set(
        combinations(sorted(load_user_movie_sets(medium_folder, min_ratings)), 2)
    )


def test_genre_clusters_are_compact_and_deterministic(spark, medium_folder):
    rows = sorted(catalog.user_taste_segments(spark, medium_folder).collect())
    movie_rows = (
        connect_duckdb(medium_folder)
        .sql("SELECT movie_id, string_split(genres, '|') FROM movies")
        .fetchall()
    )
    genres_by_movie = {
        movie: set(genres or []) - {"", "(no genres listed)"}
        for movie, genres in movie_rows
    }
    genres = sorted(set().union(*genres_by_movie.values()))
    counts = {
        user: Counter(
            genre for movie in movies for genre in genres_by_movie.get(movie, ())
        )
        for user, movies in load_user_movie_sets(medium_folder, 1).items()
    }
    expected = {
        user: [count[genre] / count.total() for genre in genres]
        for user, count in counts.items()
        if count
    }
    assert {row.user_id: row.shares for row in rows} == expected

    shares = np.array([row.shares for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((shares - centroids[segments]) ** 2).sum() <= 0.75 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    assert sorted(catalog.user_taste_segments(spark, medium_folder).collect()) == rows


def test_each_genre_profile_gets_own_cluster_when_fewer_than_k(spark):
    movies = table(
        spark,
        "movies",
        [(0, "", "Drama"), (1, "", "War"), (2, "", "Drama|War"), (3, "", None)],
    )
    ratings = table(spark, "ratings", [(user, user % 4, 3.0, 0) for user in range(40)])
    segments = (
        cluster_users_by_genre(ratings, movies)
        .selectExpr("user_id % 4", "segment")
        .distinct()
    )
    assert_same_rows(segments, [(1, 0), (2, 1), (0, 2)])


def test_empty_clusters_are_seeded_from_farthest_points(spark):
    points = create_local_df(
        spark, [([0.0],), ([0.1],), ([0.6],), ([1.0],)], "shares array<double>"
    )
    assert fill_empty_clusters(points, [[0.05]], 3) == [[0.05], [1.0], [0.6]]
