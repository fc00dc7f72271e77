"""Shuffle and disk usage tests for the study pipeline and the recommenders. All ratings are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelkin.jobs.study import StudyPipeline
from reelkin.operators.als.model import VECTOR_SCHEMA, AlsSettings, FactorModel
from reelkin.operators.als.training import Trainer, rating_cells
from reelkin.operators.recommenders import predict_light_users
from reelkin.operators.similarity.search import find_similarity_lower_bound
from reelkin.operators.similarity.sets import movie_sets
from reelkin.operators.splits import split_at_random, split_by_time
from reelkin.plans import factors
from reelkin.sources.csv_files import read_csv
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, session_settings, capture_stage_metrics

ROWS_PER_TASK_KEY = "spark.reelkin.rowsPerTask"


def make_random_ratings(spark, n_rows, user_id_expr):
    return spark.range(0, n_rows, numPartitions=2).selectExpr(
        f"{user_id_expr} AS user_id",
        "pmod(xxhash64(id), 5000) AS movie_id",
        "nullif(double(pmod(hash(id), 6)), 0) AS rating",
        "pmod(xxhash64(-id), 100000000) AS ts",
    )


def make_random_model(spark, n_users, n_movies):
    """Return a materialized rank-100 model with its user and movie factor matrices."""
    matrices = np.split(
        np.random.default_rng(1)
        .normal(size=(n_users + n_movies, 100))
        .astype(np.float32),
        [n_users],
    )
    factor_rows = (
        [(n, 1, vector) for n, vector in enumerate(matrix.tolist())]
        for matrix in matrices
    )
    factor_dfs = (
        materialize(create_local_df(spark, rows, VECTOR_SCHEMA)) for rows in factor_rows
    )
    return FactorModel(*factor_dfs, AlsSettings()), *matrices


def test_study_exports_ratings_as_gzipped_files_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    rows = [(n // 10, n % 10, 3.5, n) for n in range(249)] + [(None, None, None, None)]
    write_tables(tmp_path, {"ratings": rows})
    monkeypatch.setattr(factors, "scratch_path", lambda _, label: f"{tmp_path}/{label}")
    monkeypatch.setattr(
        StudyPipeline, "run", lambda study: read_csv(spark, study.ratings_csv)
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: 100}):
        assert_same_rows(factors.full_study_run(spark, str(tmp_path)), rows)
    files = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in tmp_path.glob("study/ratings.csv/part-*")
    ]
    assert sorted(len(lines) - 1 for lines in files) == [50, 100, 100]
    assert {lines[0] for lines in files} == {b"userId,movieId,rating,timestamp"}


@pytest.mark.parametrize("operator", [split_by_time, split_at_random, movie_sets])
def test_users_below_min_ratings_are_filtered_before_shuffle(spark, operator):
    ratings = make_random_ratings(
        spark, 20_000, "if(id < 1000, id div 500, id div 100)"
    )
    with capture_stage_metrics(spark) as stages:
        result = operator(ratings, min_ratings=500).collect()
    assert {row.user_id for row in result} == {0, 1}
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2000
    with session_settings(spark, {"spark.reelkin.broadcastBytes": 0}):
        assert_same_rows(operator(ratings, min_ratings=500), result)


def test_similarity_lower_bound_shuffles_only_compared_sets(spark):
    movies_expr = (
        "sort_array(transform(sequence(1, 3000), n -> xxhash64(id div 2, n))) AS movies"
    )
    sets = materialize(spark.range(200).selectExpr("id AS user_id", movies_expr))
    with capture_stage_metrics(spark) as stages:
        assert find_similarity_lower_bound(sets, 1) == 1.0
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 8 * 3000 * 200 / 2


def test_rating_blocks_are_stored_compactly(spark):
    ratings = make_random_ratings(spark, 120_000, "id div 500")
    trainer = Trainer(
        ratings.selectExpr("user_id", "movie_id % 500 AS movie_id", "rating")
    )
    with capture_stage_metrics(spark) as stages:
        trainer.fit(AlsSettings(rank=2, max_iter=1))
    assert (
        0
        < sum(stage.outputBytes() for stage in stages)
        < 3.5 * 2 * trainer.cells.count()
    )


@pytest.mark.parametrize("user", ["id div 1000", "if(id < 12000, -1, id div 1000)"])
def test_duplicate_ratings_are_aggregated_without_shuffling_individual_rows(
    spark, user
):
    ratings = make_random_ratings(spark, 60_000, user).withColumn(
        "movie_id", F.col("movie_id") % 500
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: 10_000}), capture_stage_metrics(
        spark
    ) as stages:
        cells = rating_cells(ratings).collect()
    agg_exprs = F.count("*"), F.avg("rating").cast("float"), F.count("*").cast("float")
    assert_same_rows(
        cells, ratings.dropna().groupBy("user_id", "movie_id").agg(*agg_exprs)
    )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 3 * 60_000


def test_predict_light_users_does_not_store_active_user_ratings_twice(spark):
    ratings = make_random_ratings(
        spark, 101_000, "if(id < 100000, id div 1000, id div 10)"
    )
    ratings = ratings.withColumn("movie_id", F.col("movie_id") % 50).fillna(
        {"rating": 3.0}
    )
    with capture_stage_metrics(spark) as stages:
        predictions = predict_light_users(
            ratings, AlsSettings(rank=2, max_iter=1)
        ).collect()
    assert sorted(row.user_id for row in predictions) == sorted(
        2 * list(range(10_000, 10_100))
    )
    assert 0 < sum(stage.outputBytes() for stage in stages) < 4 * 101_000


def test_recommend_does_not_shuffle_broadcastable_movie_factors(spark):
    model, users, movies = make_random_model(spark, 60, 600)
    top_movies = np.argsort(-users @ movies.T)[:, :5]
    expected = [
        (user, index + 1, int(movie))
        for (user, index), movie in np.ndenumerate(top_movies)
    ]
    with session_settings(spark, {"spark.reelkin.vectorsPerBlock": 200}):
        with capture_stage_metrics(spark) as stages:
            assert_same_rows(model.recommend(5).drop("score"), expected)
        with session_settings(spark, {"spark.reelkin.broadcastBytes": 0}):
            assert_same_rows(model.recommend(5).drop("score"), expected)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < movies.nbytes / 2


def test_seen_movies_are_compressed_for_shuffle(spark):
    """User 0 has no seen movies, and user 1 has many duplicates."""
    model, users, movies = make_random_model(spark, 41, 3000)
    seen = spark.range(0, 80_000, numPartitions=2).selectExpr(
        "if(id < 60000, 1 + id div 1500, 1) AS user_id",
        "pmod(xxhash64(id), if(id < 60000, 3000, 50)) AS movie_id",
    )
    scores = users @ movies.T
    scores[tuple(column.to_numpy() for column in seen.toArrow())] = -np.inf
    expected = [
        (user, index + 1, int(movie))
        for (user, index), movie in np.ndenumerate(np.argsort(-scores)[:, :5])
    ]
    with session_settings(spark, {ROWS_PER_TASK_KEY: 10_000}), capture_stage_metrics(
        spark
    ) as stages:
        assert_same_rows(model.recommend(5, exclude=seen).drop("score"), expected)
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 5 * 60_000


def test_similar_movies_does_not_reshuffle_factors_to_join_neighbors(spark):
    model, _, movies = make_random_model(spark, 1, 2000)
    unit_vectors = movies / np.linalg.norm(movies.astype(float), axis=1, keepdims=True)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), capture_stage_metrics(spark) as stages:
        result = sorted(model.similar_movies(2).collect())
    assert [row.neighbors for row in result] == np.argsort(
        -unit_vectors @ unit_vectors.T
    )[:, 1:3].tolist()
    assert [row.factors for row in result] == movies.tolist()
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 3 * movies.nbytes
