"""Queries over the movie catalog, tags and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import catalog
from reelkin.operators.tastes import cluster_users_by_genre
from reelkin.plans.shared import GENRE_LIST_EXPR, load_ratings
from reelkin.sources.tables import read_table


def movie_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per catalog movie, enriched with external ids, rating statistics and a tag count."""
    return catalog.build_movie_profiles(
        *(
            read_table(spark, folder, name)
            for name in ("movies", "links", "ratings", "tags")
        )
    )


MOVIE_PROFILES_SQL = f"""
WITH rated AS (
    SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating
    FROM ratings GROUP BY movie_id
),
tagged AS (SELECT movie_id, count(*) AS n_tags FROM tags GROUP BY movie_id)
SELECT movie_id, title,
       try_cast(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INTEGER) AS release_year,
       {GENRE_LIST_EXPR.format(genres="genres")} AS genres,
       imdb_id, tmdb_id,
       coalesce(n_ratings, 0) AS n_ratings, coalesce(n_users, 0) AS n_users, mean_rating, coalesce(n_tags, 0) AS n_tags
FROM movies LEFT JOIN links USING (movie_id) LEFT JOIN rated USING (movie_id) LEFT JOIN tagged USING (movie_id)
"""


def movie_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's top ten tags, ranked by distinct user count."""
    return catalog.top_tags(read_table(spark, folder, "tags"))


# DuckDB lowercases one character at a time, so Unicode's two special cases (dotted I, final sigma) are handled explicitly.
MOVIE_TOP_TAGS_SQL = r"""
WITH prepared AS (
    SELECT user_id, movie_id, regexp_replace(replace(tag, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g') AS text
    FROM tags WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
counted AS (
    SELECT movie_id, trim(regexp_replace(nfc_normalize(lower(text)), '[ \t\r\n]+', ' ', 'g'), ' ') AS tag,
           count(DISTINCT user_id) AS n_users
    FROM prepared GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag)::INTEGER AS rank, tag, n_users
FROM counted WHERE tag <> '' QUALIFY rank <= 10
"""


def genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most-rated movies in each genre."""
    return catalog.top_movies_per_genre(
        load_ratings(spark, folder), read_table(spark, folder, "movies")
    )


GENRE_TOP_MOVIES_SQL = f"""
WITH listed AS (
    SELECT movie_id, title, unnest(list_distinct({GENRE_LIST_EXPR.format(genres="genres")})) AS genre FROM movies
),
counted AS (SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id)::INTEGER AS rank,
       movie_id, title, n_ratings
FROM listed JOIN counted USING (movie_id) QUALIFY rank <= 100
"""


def user_taste_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into eight segments by the genre distribution of their rated movies."""
    return cluster_users_by_genre(
        load_ratings(spark, folder), read_table(spark, folder, "movies")
    )
