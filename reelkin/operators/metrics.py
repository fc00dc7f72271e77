"""Metrics for evaluating ranked recommendations against held-out ratings.

Each list is first reduced to one row with ``n_true``, the number of relevant movies, and ``hits``, the sorted ranks
at which relevant movies appear. The array collected per row is therefore bounded by the list length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import average_precision_at, ndcg_at, precision_at, rmse
from reelkin.functions.values import all_not_null


def ground_truth_pairs(held_out: DataFrame, *keys: str) -> DataFrame:
    """Return distinct held-out user-movie pairs per ``keys``. Any rated movie is relevant, regardless of its rating."""
    return (
        held_out.filter(all_not_null("user_id", "movie_id"))
        .select(*keys, "user_id", "movie_id")
        .distinct()
    )


def ground_truth_sets(held_out: DataFrame) -> DataFrame:
    """Collect each user's relevant movies per split into a sorted array."""
    return (
        ground_truth_pairs(held_out, "split")
        .groupBy("split", "user_id")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("movies"))
        .withColumn("n_movies", F.size("movies").cast("bigint"))
    )


def global_list_hits(global_list: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute hits per split and user for a global top-n list, without replicating the list for each user."""
    ranks = F.broadcast(global_list.select("movie_id", "rank"))
    return (
        ground_truth_pairs(held_out, "split")
        .join(ranks, "movie_id", "left")
        .groupBy("split", "user_id")
        .agg(
            F.count("*").alias("n_true"),
            F.sort_array(F.collect_list("rank")).alias("hits"),
        )
    )


def personalized_list_hits(
    recommendations: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Compute hits per user for recommendations given as ``user_id``, ``rank``, ``movie_id``.

    Only users with both recommendations and relevant movies are included.
    """
    return (
        ground_truth_pairs(held_out)
        .withColumn("is_true", F.lit(True))
        .join(
            recommendations.select("user_id", "movie_id", "rank"),
            ["user_id", "movie_id"],
            "full",
        )
        .groupBy("user_id")
        .agg(
            F.count("rank").alias("n_listed"),
            F.count("is_true").alias("n_true"),
            F.sort_array(F.collect_list(F.when(F.col("is_true"), F.col("rank")))).alias(
                "hits"
            ),
        )
        .filter((F.col("n_listed") > 0) & (F.col("n_true") > 0))
        .drop("n_listed")
    )


def compute_ranking_metrics(hits: DataFrame, k: Column | int) -> DataFrame:
    """Compute precision, average precision and NDCG at ``k`` for each list. The metrics are null when ``k`` is 0."""
    cutoff = F.col("k")
    hit_ranks = F.col("hits")
    n_true = F.col("n_true")
    return (
        hits.withColumn("k", F.lit(k).cast("int"))
        .withColumn("hits", F.filter("hits", lambda rank: rank <= cutoff))
        .withColumns(
            {
                "n_hits": F.size(hit_ranks).cast("bigint"),
                "precision_at_k": precision_at(cutoff, hit_ranks),
                "ap_at_k": average_precision_at(cutoff, hit_ranks, n_true),
                "ndcg_at_k": ndcg_at(cutoff, hit_ranks, n_true),
            }
        )
        .drop("hits")
    )


def mean_metrics(
    ranking_metrics: DataFrame, keys: Sequence[str] = (), count_as: str = "n_users"
) -> DataFrame:
    """Return unweighted means of the ``compute_ranking_metrics`` output. Lists without hits count as zero."""
    return ranking_metrics.groupBy(*keys).agg(
        F.count("*").alias(count_as),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("ap_at_k").alias("map_at_k"),
        F.avg("ndcg_at_k").alias("ndcg_at_k"),
    )


def prediction_error(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scored`` and ``rmse`` per ``keys``. Every row must have a ``prediction`` and a ``rating``."""
    error = rmse(F.col("prediction"), F.col("rating"))
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_scored"), error.alias("rmse")
    )
