"""User-based and item-based collaborative filtering on the time-based split. No model training is required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.evaluate import evaluate_movie_neighbors, evaluate_twin_predictions
from reelkin.plans.shared import TIME_SPLIT_CTES, write_temp_splits, time_split
from reelkin.sources.scratch import scratch_path


def twin_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's validation and test ratings from the training ratings of similar users (twins)."""
    splits_folder = write_temp_splits(time_split(spark, folder))
    return evaluate_twin_predictions(
        spark, splits_folder, scratch_path(spark, "predictions")
    )


# Expected predictions, assuming the similar-user search has perfect recall.
TWIN_RATING_PREDICTIONS_SQL = f"""
WITH {TIME_SPLIT_CTES},
usable AS (SELECT * FROM labeled WHERE movie_id IS NOT NULL AND isfinite(rating)),
cells AS (
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS mean, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT user_id, movie_id, avg(rating) AS rating FROM usable WHERE split = 'train' GROUP BY user_id, movie_id)
),
twins AS (
    SELECT a.user_id, b.user_id AS twin, corr(a.rating, b.rating) AS weight
    FROM cells a JOIN cells b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
    HAVING 3 * count(*) > a.size + b.size AND weight > 1e-9
       AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
),
opinions AS (
    SELECT twins.user_id, movie_id, count(*) AS n, sum(weight * (rating - mean)) / sum(weight) AS shift
    FROM twins JOIN cells ON cells.user_id = twin GROUP BY twins.user_id, movie_id
)
SELECT split, user_id, movie_id, rating, ts, coalesce(n, 0) AS n_twins, mean + coalesce(shift, 0) AS prediction
FROM usable LEFT JOIN (SELECT user_id, min(mean) AS mean FROM cells GROUP BY user_id) USING (user_id)
LEFT JOIN opinions USING (user_id, movie_id) WHERE split <> 'train'
"""


def movie_neighbor_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 100 unseen movies per active user by item-item similarity, each with its top contributing movie."""
    return evaluate_movie_neighbors(
        spark,
        write_temp_splits(time_split(spark, folder)),
        scratch_path(spark, "lists"),
    )


MOVIE_NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {TIME_SPLIT_CTES},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM labeled WHERE split = 'train' AND movie_id IS NOT NULL)
),
nearest AS (
    SELECT movie_id, unnest(arg_min(struct_pack(neighbor, jaccard), (-jaccard, -n, neighbor), 100)) AS near
    FROM (
        SELECT a.movie_id, b.movie_id AS neighbor, count(*) AS n, count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.size, b.size
    )
    GROUP BY movie_id
),
scored AS (
    SELECT user_id, near.neighbor AS movie_id, sum(near.jaccard) AS score,
           arg_min(seen.movie_id, (-near.jaccard, seen.movie_id)) AS because_of
    FROM seen JOIN nearest ON seen.movie_id = nearest.movie_id GROUP BY user_id, near.neighbor
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, score, because_of
FROM scored ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 100
"""
