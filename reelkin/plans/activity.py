"""Queries for rating activity statistics and active-user filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import activity
from reelkin.plans.shared import load_ratings


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the ratings table."""
    return load_ratings(spark, folder).agg(F.count("*").alias("n_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM ratings"


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all users with at least one rating. Control pairs are sampled from this population."""
    return activity.distinct_users(load_ratings(spark, folder))


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL"


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with enough ratings for the splits, flagging those who also qualify for the similarity search."""
    return activity.active_users(load_ratings(spark, folder))


ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, count(*) >= 2500 AS is_heavy
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 500
"""


def active_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ratings from active users."""
    return activity.filter_active_user_ratings(load_ratings(spark, folder))


ACTIVE_RATINGS_SQL = (
    f"SELECT * FROM ratings SEMI JOIN ({ACTIVE_USERS_SQL}) USING (user_id)"
)


def activity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users, ratings, movies and user pairs retained at each of six activity thresholds."""
    return activity.threshold_sweep(load_ratings(spark, folder))


ACTIVITY_THRESHOLD_SWEEP_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ratings WHERE user_id IS NOT NULL)
SELECT min_ratings,
       count(DISTINCT user_id) AS n_users,
       count(user_id) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies,
       n_users * (n_users - 1) // 2 AS n_pairs
FROM (SELECT unnest([1, 20, 100, 500, 1000, 2500]) AS min_ratings) LEFT JOIN counted ON n >= min_ratings
GROUP BY min_ratings
"""


def user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the rating counts per user and per movie to show their long-tailed distributions."""
    return activity.activity_quantiles(load_ratings(spark, folder))


def movie_audience_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct raters per movie. Repeated ratings do not inflate the count."""
    return activity.estimate_distinct_raters(load_ratings(spark, folder))
