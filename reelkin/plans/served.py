"""Queries that evaluate lists served by external recommenders against the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import served
from reelkin.plans.shared import (
    HIT_RANKS_EXPR,
    LIST_METRICS_CTE,
    MEAN_METRICS_EXPRS,
    load_ratings,
)
from reelkin.sources.tables import read_table


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "served_lists")


def served_lists_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the served lists into one row per recommendation, ranked in display order."""
    return served.flatten(_lists(spark, folder))


SERVED_LISTS_FLATTEN_SQL = """
SELECT list_id, rank::INTEGER AS rank, user_id, model_name, entry.movie_id, entry.score
FROM (SELECT *, unnest(recommendations) AS entry, generate_subscripts(recommendations, 1) AS rank FROM served_lists)
"""


def recommendation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each served list's movie IDs in display order."""
    return served.extract_movie_ids(_lists(spark, folder))


RECOMMENDATION_IDS_SQL = """
SELECT list_id, user_id, model_name, list_transform(recommendations, lambda entry: entry.movie_id) AS movies
FROM served_lists
"""


def served_lists_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's precision, MAP and NDCG at 100 against its users' subsequent ratings."""
    return served.ranking_metrics(
        _lists(spark, folder), read_table(spark, folder, "rating_feed")
    )


SERVED_LISTS_RANKING_METRICS_SQL = f"""
WITH truth AS (
    SELECT DISTINCT list_id, model_name, movie_id
    FROM served_lists JOIN rating_feed USING (user_id)
    WHERE op = 'rate' AND ts >= served_ts AND movie_id IS NOT NULL AND recommendations IS NOT NULL
),
firsts AS (
    SELECT list_id, movie_id, min(rank) AS rank FROM ({SERVED_LISTS_FLATTEN_SQL}) WHERE rank <= 100 GROUP BY ALL
),
found AS (
    SELECT model_name, 100 AS k, count(*) AS n_true, {HIT_RANKS_EXPR} AS hits
    FROM truth LEFT JOIN firsts USING (list_id, movie_id) GROUP BY list_id, model_name
),{LIST_METRICS_CTE}
SELECT model_name, count(*) AS n_lists, {MEAN_METRICS_EXPRS} FROM scored GROUP BY model_name
"""


def served_lists_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's RMSE against its users' subsequent ratings."""
    return served.rating_errors(
        _lists(spark, folder), read_table(spark, folder, "rating_feed")
    )


SERVED_LISTS_RMSE_SQL = """
WITH entries AS (SELECT model_name, user_id, served_ts, unnest(recommendations, recursive := true) FROM served_lists),
errors AS (
    SELECT model_name, score - rating AS error
    FROM entries JOIN (SELECT DISTINCT * FROM rating_feed) USING (user_id, movie_id)
    WHERE op = 'rate' AND ts >= served_ts AND isfinite(score) AND isfinite(rating)
)
SELECT model_name, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM (SELECT DISTINCT model_name FROM served_lists) LEFT JOIN errors USING (model_name) GROUP BY model_name
"""


def served_lists_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's catalog coverage and popularity bias."""
    return served.coverage(
        _lists(spark, folder),
        read_table(spark, folder, "movies"),
        load_ratings(spark, folder),
    )


SERVED_LISTS_COVERAGE_SQL = f"""
WITH popular AS (
    SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 100
),
entries AS (
    SELECT list_id, movie_id,
           movie_id IN (SELECT movie_id FROM movies) AS in_catalog,
           movie_id IN (SELECT movie_id FROM popular) AS is_popular
    FROM ({SERVED_LISTS_FLATTEN_SQL})
)
SELECT model_name,
       count(DISTINCT list_id) AS n_lists,
       count(movie_id) AS n_entries,
       count(DISTINCT movie_id) FILTER (in_catalog) AS n_movies,
       n_movies / (SELECT nullif(count(*), 0) FROM movies) AS coverage,
       count(*) FILTER (is_popular) / nullif(n_entries, 0) AS popular_share
FROM served_lists LEFT JOIN entries USING (list_id) GROUP BY model_name
"""
