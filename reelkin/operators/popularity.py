"""Popularity baseline: recommend the movies with the most training rows, regardless of rating value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.values import all_not_null
from reelkin.operators.activity import count_ratings_by
from reelkin.operators.metrics import (
    compute_ranking_metrics,
    mean_metrics,
    global_list_hits,
)
from reelkin.operators.skew import skew_join, add_row_numbers, aggregate_by_key
from reelkin.operators.splits import held_out, held_out_split_names, select_split
from reelkin.operators.top import top_overall
from reelkin.settings import TOP_N
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df


def top_movies(ratings: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return ``rank``, ``movie_id`` and ``n_ratings`` of the ``n`` most-rated movies, breaking ties by lowest id."""
    return top_movies_from_counts(count_ratings_by(ratings, "movie_id"), n)


def top_movies_from_counts(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_overall(counts, popularity_order(), n)


def popularity_order() -> list[Column]:
    return [-F.col("n_ratings"), F.col("movie_id")]


def rank_all_movies(counts: DataFrame) -> DataFrame:
    """Rank movies by ``n_ratings`` without a global sort, adding a cumulative offset to the row number within ties."""
    # A table of r ratings has fewer than sqrt(2r) distinct counts, so their histogram is small.
    preceding_window = Window.orderBy(F.desc("n_ratings")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = counts.groupBy("n_ratings").count()
    offsets = histogram.select(
        "n_ratings", F.zeroifnull(F.sum("count").over(preceding_window)).alias("ahead")
    )
    tie_ranks = add_row_numbers(
        counts.select("movie_id", "n_ratings"), ["n_ratings"], ["movie_id"]
    )
    ranked = skew_join(tie_ranks, materialize(offsets), "n_ratings")
    return ranked.select(
        (F.col("ahead") + F.col("position")).alias("place"), "movie_id", "n_ratings"
    )


def cross_join_top_movies(top: DataFrame, users: DataFrame) -> DataFrame:
    """Cross join ``users`` with the ``rank`` and ``movie_id`` entries of a top-n list."""
    entries = top.agg(F.collect_list(F.struct("rank", "movie_id"))).scalar()
    return users.withColumn("entries", entries).select(
        *users.columns, F.inline("entries")
    )


def recommend_to_all(labeled: DataFrame, n: int = TOP_N) -> DataFrame:
    """Recommend the same list to every user with held-out movies, flagging their training movies as ``seen``."""
    valid_ratings = labeled.filter(F.col("movie_id").isNotNull())
    top = materialize(
        top_movies(select_split(valid_ratings, "train"), n).select("rank", "movie_id")
    )
    in_train = F.col("split") == "train"
    users = (
        valid_ratings.join(F.broadcast(top), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.bool_or(~in_train).alias("evaluated"),
            F.collect_set(F.when(in_train, F.col("rank"))).alias("seen"),
        )
        .filter("evaluated")
    )
    is_seen = F.array_contains("seen", F.col("rank"))
    return cross_join_top_movies(top, users).select(
        "user_id", "rank", "movie_id", is_seen.alias("seen")
    )


def recommend_unseen(
    counts: DataFrame, history: DataFrame, n: int = TOP_N
) -> DataFrame:
    """For each user in ``history``, recommend the ``n`` most-rated movies in ``counts`` absent from their history.

    A user who has seen s movies needs only the top n + s ranks, so the cost scales with history and list sizes
    rather than users times movies. A row with a null movie includes its user without excluding any movie.
    """
    ranking = materialize(rank_all_movies(materialize(counts)))
    n_movies = ranking.count()

    def collect_seen_ranks(df: DataFrame) -> DataFrame:
        ranked = skew_join(
            df.distinct(),
            ranking.drop("n_ratings"),
            "movie_id",
            "left",
            table_rows=n_movies,
        )
        return ranked.groupBy("user_id").agg(F.collect_list("place").alias("seen"))

    user_movies = history.select("user_id", "movie_id").filter(
        F.col("user_id").isNotNull()
    )
    users = aggregate_by_key(user_movies, ["user_id"], collect_seen_ranks)
    candidate_ranks = F.sequence(
        F.lit(1).cast("bigint"), F.size("seen").cast("bigint") + n
    )
    unseen_ranks = users.select(
        "user_id",
        F.posexplode(F.slice(F.array_except(candidate_ranks, "seen"), 1, n)).alias(
            "index", "place"
        ),
    )
    recs = skew_join(unseen_ranks, ranking, "place", table_rows=n_movies)
    return recs.select(
        "user_id", (F.col("index") + 1).alias("rank"), "movie_id", "n_ratings"
    )


def recommend_unseen_from_train(train: DataFrame, n: int = TOP_N) -> DataFrame:
    """Run ``recommend_unseen`` with popularity counts and user histories from the same stored table."""
    valid_ratings = train.filter(all_not_null("user_id", "movie_id"))
    return recommend_unseen(
        count_ratings_by(valid_ratings, "movie_id"), valid_ratings, n
    )


def _get_hits_and_list_length(labeled: DataFrame, n: int) -> tuple[DataFrame, int]:
    top_rows = (
        top_movies(select_split(labeled, "train"), n).select("rank", "movie_id").take(n)
    )
    global_list = create_local_df(
        labeled.sparkSession, top_rows, "rank int, movie_id bigint"
    )
    return global_list_hits(global_list, held_out(labeled)), len(top_rows)


def metrics_per_user(labeled: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute per-user ranking metrics on the val and test splits. ``k`` is the actual list length."""
    return compute_ranking_metrics(*_get_hits_and_list_length(labeled, n))


def metrics_by_cutoff(labeled: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute mean precision, MAP and NDCG on val and test for each cutoff ``top_n``, in a single pass."""
    hits, list_length = _get_hits_and_list_length(labeled, max(cutoffs))
    top_n = F.explode(F.lit(list(cutoffs)))
    k = F.least("top_n", F.lit(list_length))
    means = mean_metrics(
        compute_ranking_metrics(hits.withColumn("top_n", top_n), k), ["split", "top_n"]
    )
    split_cutoffs = (
        held_out_split_names(labeled.sparkSession)
        .withColumn("top_n", top_n)
        .withColumn("k", k)
    )
    return split_cutoffs.join(means, ["split", "top_n"], "left").fillna(0, "n_users")


def evaluate(labeled: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute mean precision, MAP and NDCG of the top-n list, with one row for val and one for test."""
    return metrics_by_cutoff(labeled, [n]).drop("top_n")
