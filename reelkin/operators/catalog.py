"""Movie profiles and rankings built from catalog metadata, ratings and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import (
    NO_GENRES,
    parse_genres,
    normalize_tag,
    extract_release_year,
)
from reelkin.functions.values import all_not_null, is_finite
from reelkin.operators.activity import count_ratings_by
from reelkin.operators.popularity import popularity_order
from reelkin.operators.top import top_per_group
from reelkin.settings import TOP_N


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and distinct ``genre``, keeping the movie's other columns."""
    genre = F.explode(F.array_distinct(parse_genres(F.col("genres"))))
    return movies.withColumn("genre", genre).drop("genres")


def explode_known_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``genre``, dropping the ``NO_GENRES`` placeholder even when listed with real genres."""
    return explode_genres(movies.select("movie_id", "genres")).filter(
        F.col("genre") != NO_GENRES
    )


def build_movie_profiles(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return one row per catalog movie with its release year, genres, external ids, and rating and tag statistics."""
    rating_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.when(is_finite("rating"), F.col("rating"))).alias("mean_rating"),
    )
    tag_counts = tags.groupBy("movie_id").agg(F.count("*").alias("n_tags"))
    metadata = movies.select(
        "movie_id",
        "title",
        extract_release_year(F.col("title")).alias("release_year"),
        parse_genres(F.col("genres")).alias("genres"),
    )
    return (
        metadata.join(links, "movie_id", "left")
        .join(rating_stats, "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
        .fillna(0, ["n_ratings", "n_users", "n_tags"])
    )


def top_tags(tags: DataFrame, n: int = 10) -> DataFrame:
    """Return each movie's top ``n`` normalized tags by distinct user count, breaking ties by ascending tag."""
    valid_tags = tags.filter(
        all_not_null("user_id", "movie_id") & F.col("tag").rlike(r"[^ \t\r\n]")
    )
    normalized = valid_tags.select(
        "movie_id", normalize_tag(F.col("tag")).alias("tag"), "user_id"
    )
    counts = normalized.groupBy("movie_id", "tag").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return top_per_group(counts, ["movie_id"], [-F.col("n_users"), "tag"], n)


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most-rated catalog movies in each genre."""
    rated_movies = movies.join(count_ratings_by(ratings, "movie_id"), "movie_id")
    return top_per_group(explode_genres(rated_movies), ["genre"], popularity_order(), n)
