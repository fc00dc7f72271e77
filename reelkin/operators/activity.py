"""Rating activity statistics for users and movies, and filters based on user activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import fits_broadcast, skew_join
from reelkin.settings import MIN_ACTIVE_RATINGS, MIN_HEAVY_RATINGS
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df

THRESHOLDS = (1, 20, 100, 500, 1000, 2500)
PERCENTILES = (1, 10, 25, 50, 75, 90, 95, 99)

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# 2 ** 14 registers give a standard error of 0.8%; low-cardinality sketches are much smaller and nearly exact.
_SKETCH_BITS = 14


def count_ratings_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``n_ratings`` per non-null ``user_id`` or ``movie_id``, including duplicates and rows with other nulls."""
    return (
        ratings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_ratings"))
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def filter_active_user_ratings(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Return all rows for users with at least ``min_ratings`` rows."""
    return skew_join(
        ratings, _users_with_min_ratings(ratings, min_ratings), "user_id", "left_semi"
    )


def filter_light_user_ratings(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Return the rows that ``filter_active_user_ratings`` excludes."""
    return skew_join(
        ratings, _users_with_min_ratings(ratings, min_ratings), "user_id", "left_anti"
    )


def prune_light_users(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Filter like ``filter_active_user_ratings`` if a broadcast join is possible; otherwise return all rows.

    This best-effort prefilter shrinks a later shuffle by user. The caller must still apply the minimum afterwards.
    """
    if min_ratings <= 1:
        return ratings
    users = _users_with_min_ratings(ratings, min_ratings)
    return (
        ratings.join(F.broadcast(users), "user_id", "left_semi")
        if fits_broadcast(users, users.count())
        else ratings
    )


def _users_with_min_ratings(ratings: DataFrame, min_ratings: int) -> DataFrame:
    return materialize(
        count_ratings_by(ratings, "user_id")
        .filter(F.col("n_ratings") >= min_ratings)
        .select("user_id")
    )


def active_users(
    ratings: DataFrame,
    min_ratings: int = MIN_ACTIVE_RATINGS,
    min_heavy_ratings: int = MIN_HEAVY_RATINGS,
) -> DataFrame:
    """Return the row count, distinct movie count and ``is_heavy`` for each user with at least ``min_ratings`` rows."""
    return (
        ratings.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
        .filter(F.col("n_ratings") >= min_ratings)
        .withColumn("is_heavy", F.col("n_ratings") >= min_heavy_ratings)
    )


def threshold_sweep(
    ratings: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the users, ratings, movies and user pairs retained at each activity threshold.

    A movie is retained if and only if its most active rater is, so a single pass covers all thresholds.
    """
    users = materialize(count_ratings_by(ratings, "user_id"))
    ratings_with_counts = skew_join(
        ratings.select("user_id", "movie_id").dropna(), users, "user_id"
    )
    movies = ratings_with_counts.groupBy("movie_id").agg(
        F.max("n_ratings").alias("n_ratings")
    )
    is_user = F.col("is_user")
    retained_counts = (
        users.select("n_ratings", F.lit(True).alias("is_user"))
        .unionByName(movies.select("n_ratings", F.lit(False).alias("is_user")))
        .withColumn("min_ratings", F.explode(F.lit(list(thresholds))))
        .filter(F.col("n_ratings") >= F.col("min_ratings"))
        .groupBy("min_ratings")
        .agg(
            F.count_if(is_user).alias("n_users"),
            F.sum(F.when(is_user, F.col("n_ratings"))).alias("n_ratings"),
            F.count_if(~is_user).alias("n_movies"),
        )
    )
    all_thresholds = create_local_df(
        ratings.sparkSession, zip(thresholds), "min_ratings int"
    )
    n_pairs = F.expr("cast(n_users as decimal(19, 0)) * (n_users - 1) div 2")
    return (
        all_thresholds.join(retained_counts, "min_ratings", "left")
        .fillna(0)
        .withColumn("n_pairs", n_pairs)
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ratings per user and per movie with a mergeable sketch. Each is an observed count."""
    ids = ratings.select(
        F.col("user_id").alias("user"), F.col("movie_id").alias("movie")
    )
    counts = (
        ids.unpivot([], ["user", "movie"], "entity", "id")
        .dropna()
        .groupBy("entity", "id")
        .count()
    )
    quantiles = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        counts.groupBy("entity")
        .agg(
            F.count("*").alias("n_entities"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .select(
            "entity", "n_entities", F.explode("values").alias("percentile", "n_ratings")
        )
        .select("entity", "percentile", "n_entities", "n_ratings")
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each movie's row count and a HyperLogLog estimate of its distinct raters."""
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS))
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"), approx_users.alias("approx_users"))
    )
