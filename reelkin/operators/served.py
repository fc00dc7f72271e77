"""Evaluate the lists served by any recommender against subsequent rating events.

A served list has a unique ``list_id``, a ``user_id``, a ``model_name``, a ``served_ts`` and its
``recommendations``: ``movie_id`` and predicted ``score``, in display order.

A user may have many lists and many events. To avoid a many-to-many join, both are unioned into one timeline,
sorted newest first, where a running total aggregates the events that followed each list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.values import all_not_null, is_finite, is_rate_event
from reelkin.operators.metrics import compute_ranking_metrics, mean_metrics
from reelkin.operators.popularity import top_movies
from reelkin.operators.skew import skew_join, add_running_totals
from reelkin.settings import TOP_N
from reelkin.sources.scratch import materialize


def _explode_entries(lists: DataFrame) -> DataFrame:
    list_cols = ["user_id", "model_name", "served_ts"]
    exploded = lists.select(
        "list_id", *list_cols, F.posexplode("recommendations").alias("index", "entry")
    )
    return exploded.select(
        "list_id",
        (F.col("index") + 1).alias("rank"),
        *list_cols,
        "entry.movie_id",
        "entry.score",
    )


def flatten(lists: DataFrame) -> DataFrame:
    """Return one row per entry, with its position as ``rank``. Null entries and duplicate movies are preserved."""
    return _explode_entries(lists).drop("served_ts")


def extract_movie_ids(lists: DataFrame) -> DataFrame:
    """Return each list's movie ids in display order, without the scores."""
    return lists.select(
        "list_id",
        "user_id",
        "model_name",
        F.col("recommendations.movie_id").alias("movies"),
    )


def deduplicate_entries(lists: DataFrame) -> DataFrame:
    """Return one row per list and distinct movie, with the ``rank`` of its first occurrence, dropping null users."""
    cols = ["list_id", "user_id", "model_name", "served_ts"]
    valid = lists.filter(F.col("user_id").isNotNull()).select(
        *cols, F.col("recommendations.movie_id").alias("movies")
    )
    return (
        valid.select("*", F.posexplode("movies").alias("index", "movie_id"))
        .withColumn("rank", F.col("index") + 1)
        .filter(F.array_position("movies", F.col("movie_id")) == F.col("rank"))
        .drop("movies", "index")
    )


def ranking_metrics(lists: DataFrame, feed: DataFrame, k: int = TOP_N) -> DataFrame:
    """Compute mean precision, MAP and NDCG at ``k`` per recommender.

    A list's ground truth is the movies its user rated at or after ``served_ts``. Lists without any are not scored.
    """
    valid_lists = lists.filter(all_not_null("user_id", "recommendations"))
    events = feed.filter(is_rate_event() & all_not_null("user_id", "movie_id", "ts"))
    last_rated = materialize(
        events.groupBy("user_id", "movie_id").agg(F.max("ts").alias("ts"))
    )

    timeline = last_rated.select("user_id", "ts", F.lit(1).alias("movies")).unionByName(
        valid_lists.select(
            "user_id",
            F.col("served_ts").alias("ts"),
            F.lit(0).alias("movies"),
            "list_id",
            "model_name",
        ),
        allowMissingColumns=True,
    )
    newest_first = [F.desc("ts"), F.col("list_id").asc_nulls_first()]
    running_counts = add_running_totals(
        timeline, ["user_id"], newest_first, {"n_true": "movies"}
    )
    scored_lists = running_counts.filter(
        F.col("list_id").isNotNull() & (F.col("n_true") > 0)
    )

    top_k_entries = deduplicate_entries(
        valid_lists.withColumn("recommendations", F.slice("recommendations", 1, k))
    )
    hits = (
        skew_join(top_k_entries, last_rated, ["user_id", "movie_id"])
        .filter(F.col("ts") >= F.col("served_ts"))
        .groupBy("list_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("hits"))
    )
    per_list = scored_lists.join(hits, "list_id", "left").withColumn(
        "hits", F.coalesce("hits", F.array())
    )
    return mean_metrics(
        compute_ranking_metrics(per_list, k), ["model_name"], count_as="n_lists"
    )


def rating_errors(lists: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute RMSE per recommender, comparing each score with every subsequent rating for the same user and movie."""
    keys = ["user_id", "movie_id"]
    rating, score = F.col("rating"), F.col("score")
    events = materialize(
        feed.filter(is_rate_event() & all_not_null(*keys, "ts") & is_finite("rating"))
        .select("event_id", *keys, "ts", "rating")
        .distinct()
        .groupBy(*keys, "ts")
        .agg(
            F.count("*").alias("n"),
            F.sum(rating).alias("total"),
            F.sum(rating * rating).alias("squares"),
        )
    )
    entries = (
        _explode_entries(lists)
        .filter(is_finite("score"))
        .withColumnRenamed("served_ts", "ts")
    )
    rated_entries = skew_join(
        entries,
        events.select(keys).distinct(),
        keys,
        "left_semi",
        table_rows=events.count(),
    )

    totals = {"n_later": "n", "total_later": "total", "squares_later": "squares"}
    timeline = events.unionByName(rated_entries, allowMissingColumns=True).fillna(
        0, list(totals.values())
    )
    newest_first = [F.desc("ts"), F.col("list_id").asc_nulls_first()]
    squared_error = (
        F.col("n_later") * score * score
        - 2 * score * F.col("total_later")
        + F.col("squares_later")
    )
    errors = (
        add_running_totals(timeline, keys, newest_first, totals)
        .filter(F.col("list_id").isNotNull() & (F.col("n_later") > 0))
        .groupBy("model_name")
        .agg(
            F.sum("n_later").alias("n_scored"),
            F.sqrt(
                F.greatest(F.sum(squared_error), F.lit(0.0)) / F.sum("n_later")
            ).alias("rmse"),
        )
    )
    return (
        lists.select("model_name")
        .distinct()
        .join(errors, "model_name", "left")
        .fillna(0, "n_scored")
    )


def coverage(
    lists: DataFrame, movies: DataFrame, ratings: DataFrame, n_popular: int = TOP_N
) -> DataFrame:
    """Compute each recommender's catalog coverage and the share of its entries that are among the most-rated movies."""
    catalog = movies.select("movie_id", F.lit(True).alias("in_catalog"))
    popular = F.broadcast(
        top_movies(ratings, n_popular).select(
            "movie_id", F.lit(True).alias("is_popular")
        )
    )
    entry_stats = (
        _explode_entries(lists)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("model_name", "movie_id")
        .count()
        .join(catalog, "movie_id", "left")
        .join(popular, "movie_id", "left")
        .groupBy("model_name")
        .agg(
            F.sum("count").alias("n_entries"),
            F.count("in_catalog").alias("n_movies"),
            F.sum(F.when(F.col("is_popular"), F.col("count"))).alias("n_popular"),
        )
    )
    return (
        lists.groupBy("model_name")
        .agg(F.count("*").alias("n_lists"))
        .join(entry_stats, "model_name", "left")
        .fillna(0)
        .withColumn(
            "coverage", F.try_divide("n_movies", movies.agg(F.count("*")).scalar())
        )
        .withColumn("popular_share", F.try_divide("n_popular", "n_entries"))
        .drop("n_popular")
    )
