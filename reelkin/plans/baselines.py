"""Popularity and rating prediction baselines. Queries use the time split unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.jobs.evaluate import evaluate_popularity
from reelkin.operators import baselines, metrics, popularity
from reelkin.operators.activity import count_ratings_by
from reelkin.operators.splits import select_split
from reelkin.plans.shared import (
    HIT_RANKS_EXPR,
    LIST_METRICS_CTE,
    MEAN_METRICS_EXPRS,
    TIME_SPLIT_CTES,
    write_temp_splits,
    random_split,
    load_ratings,
    time_split,
)
from reelkin.settings import TOP_N
from reelkin.sources.scratch import materialize

CUTOFFS = (10, 20, 50, 100, 500)

_POPULARITY_CTES = f"""{TIME_SPLIT_CTES},
rated AS (SELECT DISTINCT split, user_id, movie_id FROM labeled WHERE movie_id IS NOT NULL),
popular AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INTEGER AS rank, movie_id, count(*) AS n_ratings
    FROM labeled WHERE split = 'train' AND movie_id IS NOT NULL GROUP BY movie_id
)"""

_POPULARITY_METRICS_CTES = f"""{_POPULARITY_CTES},
cutoffs AS (
    SELECT split, top_n, least(top_n, (SELECT count(*) FROM popular))::INTEGER AS k
    FROM (SELECT split, unnest({list(CUTOFFS)}) AS top_n FROM (SELECT unnest(['val', 'test']) AS split))
),
found AS (
    SELECT split, top_n, k, user_id, count(*) AS n_true, {HIT_RANKS_EXPR} AS hits
    FROM rated JOIN cutoffs USING (split) LEFT JOIN popular ON popular.movie_id = rated.movie_id AND rank <= k
    GROUP BY split, top_n, k, user_id
),{LIST_METRICS_CTE}"""

_UNSEEN_LISTS_CTES = f"""{_POPULARITY_CTES},
histories AS (SELECT user_id, list(movie_id) AS seen FROM rated WHERE split = 'train' GROUP BY user_id),
lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INTEGER AS rank, movie_id, n_ratings
    FROM (SELECT user_id, unnest(range(1, len(seen) + 101)) AS place FROM histories)
    JOIN (SELECT rank AS place, movie_id, n_ratings FROM popular) USING (place)
    ANTI JOIN (SELECT * FROM rated WHERE split = 'train') USING (user_id, movie_id)
    QUALIFY rank <= 100
),
found AS (
    SELECT user_id, 100 AS k, count(*) AS n_true, {HIT_RANKS_EXPR} AS hits
    FROM rated LEFT JOIN lists USING (user_id, movie_id)
    WHERE split = 'test' AND user_id IN (SELECT user_id FROM lists) GROUP BY user_id
),{LIST_METRICS_CTE}"""


def _materialize_interactions(labeled: DataFrame) -> DataFrame:
    """Materialize the user, movie and split columns for queries that scan them more than once."""
    return materialize(labeled.select("user_id", "movie_id", "split"))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's popularity, measured as its number of training ratings."""
    return count_ratings_by(
        select_split(time_split(spark, folder), "train"), "movie_id"
    )


ITEM_COUNTS_SQL = f"WITH {_POPULARITY_CTES} SELECT movie_id, n_ratings FROM popular"


def popular_movies_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most-rated movies in the training set."""
    return popularity.top_movies(select_split(time_split(spark, folder), "train"))


POPULAR_MOVIES_TOP_SQL = (
    f"WITH {_POPULARITY_CTES} SELECT * FROM popular WHERE rank <= 100"
)


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most-rated movies in the training set, using the random split."""
    return popularity.top_movies(select_split(random_split(spark, folder), "train"))


def popularity_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the global top 100 to every evaluated user, flagging the movies they rated in the training set."""
    return popularity.recommend_to_all(
        _materialize_interactions(time_split(spark, folder))
    )


POPULARITY_RECOMMENDATIONS_SQL = f"""
WITH {_POPULARITY_CTES},
places AS (SELECT user_id, unnest(range(1, 101)) AS place FROM rated WHERE split <> 'train' GROUP BY user_id)
SELECT user_id, rank, movie_id, split IS NOT NULL AS seen
FROM places JOIN popular ON rank = place
LEFT JOIN (SELECT * FROM rated WHERE split = 'train') USING (user_id, movie_id)
"""


def popularity_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the global top 100 to every evaluated user, using the random split."""
    return popularity.recommend_to_all(
        _materialize_interactions(random_split(spark, folder))
    )


def popularity_unseen_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each active user the 100 most popular movies they have not rated in the training set."""
    return popularity.recommend_unseen_from_train(
        select_split(_materialize_interactions(time_split(spark, folder)), "train")
    )


POPULARITY_UNSEEN_RECOMMENDATIONS_SQL = f"WITH {_UNSEEN_LISTS_CTES} SELECT * FROM lists"


def popularity_metrics_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-user ranking metrics for the top 100 on the val and test splits."""
    return popularity.metrics_per_user(
        _materialize_interactions(time_split(spark, folder))
    ).drop("k")


POPULARITY_METRICS_PER_USER_SQL = f"WITH {_POPULARITY_METRICS_CTES} SELECT * EXCLUDE (top_n, k) FROM scored WHERE top_n = 100"


def popularity_metrics_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the popularity baseline's precision, MAP and NDCG at five cutoffs."""
    return popularity.metrics_by_cutoff(
        _materialize_interactions(time_split(spark, folder)), CUTOFFS
    )


POPULARITY_METRICS_BY_CUTOFF_SQL = f"""
WITH {_POPULARITY_METRICS_CTES}
SELECT split, top_n, k, count(user_id) AS n_users, {MEAN_METRICS_EXPRS}
FROM cutoffs LEFT JOIN scored USING (split, top_n, k) GROUP BY split, top_n, k
"""


def popularity_baseline_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, MAP and NDCG for the top 100 on the persisted val and test splits."""
    return evaluate_popularity(spark, write_temp_splits(time_split(spark, folder)))


POPULARITY_BASELINE_EVALUATION_SQL = f"""
SELECT * EXCLUDE (top_n) FROM ({POPULARITY_METRICS_BY_CUTOFF_SQL}) WHERE top_n = 100
"""


def popularity_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, MAP and NDCG for the top 100 on val and test, using the random split."""
    return popularity.evaluate(_materialize_interactions(random_split(spark, folder)))


def recs_truth_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join unseen popular movies to the test ground truth, returning each user's relevant movie count and hit ranks."""
    interactions = _materialize_interactions(time_split(spark, folder))
    recommendations = popularity.recommend_unseen_from_train(
        select_split(interactions, "train")
    )
    return metrics.personalized_list_hits(
        recommendations, select_split(interactions, "test")
    )


RECS_TRUTH_JOIN_SQL = (
    f"WITH {_UNSEEN_LISTS_CTES} SELECT user_id, n_true, hits FROM found"
)


def _evaluate_unseen_lists(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    return metrics.mean_metrics(
        metrics.compute_ranking_metrics(recs_truth_join(spark, folder), TOP_N)
    ).select("n_users", metric)


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test precision@100 for recommendations of unseen popular movies."""
    return _evaluate_unseen_lists(spark, folder, "precision_at_k")


def map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test mean average precision (MAP@100) for recommendations of unseen popular movies."""
    return _evaluate_unseen_lists(spark, folder, "map_at_k")


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test NDCG@100 for recommendations of unseen popular movies."""
    return _evaluate_unseen_lists(spark, folder, "ndcg_at_k")


_UNSEEN_LIST_METRICS_SQL = f"WITH {_UNSEEN_LISTS_CTES} SELECT count(*) AS n_users, {MEAN_METRICS_EXPRS} FROM scored"
PRECISION_AT_K_SQL = f"SELECT n_users, precision_at_k FROM ({_UNSEEN_LIST_METRICS_SQL})"
MAP_AT_K_SQL = f"SELECT n_users, map_at_k FROM ({_UNSEEN_LIST_METRICS_SQL})"
NDCG_AT_K_SQL = f"SELECT n_users, ndcg_at_k FROM ({_UNSEEN_LIST_METRICS_SQL})"


def mean_baselines_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of the global, movie and user mean baselines on the val and test splits."""
    return baselines.mean_baseline_errors(time_split(spark, folder))


_MEANS_CTES = f"""{TIME_SPLIT_CTES},
usable AS (SELECT * FROM labeled WHERE movie_id IS NOT NULL AND isfinite(rating)),
means AS (
    SELECT *,
           avg(rating) FILTER (split = 'train') OVER () AS global_mean,
           avg(rating) FILTER (split = 'train') OVER (PARTITION BY movie_id) AS movie_mean,
           avg(rating) FILTER (split = 'train') OVER (PARTITION BY user_id) AS user_mean
    FROM usable
)"""

MEAN_BASELINES_RMSE_SQL = f"""
WITH {_MEANS_CTES},
errors AS (
    SELECT split, unnest({baselines.MEAN_PREDICTORS}) AS predictor,
           unnest([global_mean, movie_mean, user_mean]) - rating AS error
    FROM means WHERE movie_mean IS NOT NULL AND user_mean IS NOT NULL
)
SELECT split, predictor, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM (SELECT split, unnest({baselines.MEAN_PREDICTORS}) AS predictor FROM (SELECT unnest(['val', 'test']) AS split))
LEFT JOIN errors USING (split, predictor) GROUP BY split, predictor
"""


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the movie mean baseline's RMSE on all held-out rows, using the global mean for cold-start movies."""
    means = baselines.mean_predictions(time_split(spark, folder))
    return metrics.prediction_error(
        means.withColumn("prediction", F.coalesce("movie_mean", "global_mean")),
        ["split"],
    )


RMSE_SQL = f"""
WITH {_MEANS_CTES}
SELECT split, count(*) AS n_scored, sqrt(avg(pow(coalesce(movie_mean, global_mean) - rating, 2))) AS rmse
FROM means WHERE split <> 'train' GROUP BY split
"""


def bias_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit regularized movie and user biases on all ratings."""
    return baselines.fit_biases(load_ratings(spark, folder))


_BIAS_ITERATION_CTES = """,
movies_{n} AS MATERIALIZED (
    SELECT movie_id AS id, count(*) AS n_ratings, sum(deviation - b.bias) / (count(*) + 10) AS bias
    FROM centered JOIN users_{before} b ON user_id = b.id GROUP BY movie_id
),
users_{n} AS MATERIALIZED (
    SELECT user_id AS id, count(*) AS n_ratings, sum(deviation - b.bias) / (count(*) + 10) AS bias
    FROM centered JOIN movies_{n} b ON movie_id = b.id GROUP BY user_id
)"""

BIAS_BASELINE_MODEL_SQL = f"""
WITH usable AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)),
centered AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS deviation FROM usable),
users_0 AS (SELECT DISTINCT user_id AS id, 0 AS bias FROM usable)
{"".join(_BIAS_ITERATION_CTES.format(n=n + 1, before=n) for n in range(20))}
SELECT *, (SELECT avg(rating) FROM usable) AS global_mean
FROM (SELECT 'user' AS kind, * FROM users_20 UNION ALL SELECT 'movie', * FROM movies_20)
"""
