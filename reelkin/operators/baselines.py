"""Baseline rating predictors for benchmarking the factor model, and cold-start reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.metrics import prediction_error
from reelkin.operators.skew import skew_join
from reelkin.operators.splits import (
    held_out,
    held_out_split_names,
    select_split,
    filter_valid_ratings,
)
from reelkin.settings import Limits
from reelkin.sources.scratch import materialize

MEAN_PREDICTORS = ["global_mean", "movie_mean", "user_mean"]

_PASSES_PER_PLAN = 4


def mean_predictions(split_ratings: DataFrame) -> DataFrame:
    """Return valid held-out rows with the global, movie and user training means. Unseen ids get a null mean."""
    valid_ratings = materialize(filter_valid_ratings(split_ratings).drop("ts"))
    train = select_split(valid_ratings, "train")
    predictions = held_out(valid_ratings).withColumn(
        "global_mean", train.agg(F.avg("rating")).scalar()
    )
    for key, predictor in (("movie_id", "movie_mean"), ("user_id", "user_mean")):
        means = materialize(train.groupBy(key).agg(F.avg("rating").alias(predictor)))
        predictions = skew_join(predictions, means, key, "left")
    return predictions


def mean_baseline_errors(split_ratings: DataFrame) -> DataFrame:
    """Compute each mean predictor's RMSE on val and test, excluding cold-start rows the factor model cannot score."""
    warm_rows = mean_predictions(split_ratings).dropna(subset=MEAN_PREDICTORS)
    predictions = warm_rows.unpivot(
        ["split", "rating"], MEAN_PREDICTORS, "predictor", "prediction"
    )
    errors = prediction_error(predictions, ["split", "predictor"])
    spine = held_out_split_names(split_ratings.sparkSession).withColumn(
        "predictor", F.explode(F.lit(MEAN_PREDICTORS))
    )
    return spine.join(errors, ["split", "predictor"], "left").fillna(0, "n_scored")


def cold_start_report(split_ratings: DataFrame) -> DataFrame:
    """Summarize the val and test rows whose user or movie is missing from the training set."""
    is_cold_movie = F.col("movie_mean").isNull()
    is_cold_start = is_cold_movie | F.col("user_mean").isNull()
    counts = (
        mean_predictions(split_ratings)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_cold_start).alias("n_cold_rows"),
            F.count_distinct(F.when(is_cold_movie, F.col("movie_id"))).alias(
                "n_cold_movies"
            ),
            F.count_distinct(F.when(is_cold_start, F.col("user_id"))).alias(
                "n_users_affected"
            ),
        )
    )
    cold_share = F.try_divide("n_cold_rows", "n_rows").alias("cold_share")
    report = (
        held_out_split_names(split_ratings.sparkSession)
        .join(counts, "split", "left")
        .fillna(0)
    )
    return report.select(
        "split",
        "n_rows",
        "n_cold_rows",
        cold_share,
        "n_cold_movies",
        "n_users_affected",
    )


def fit_biases(
    ratings: DataFrame, damping: float = 10.0, passes: int = 20
) -> DataFrame:
    """Fit rating = ``global_mean`` + movie ``bias`` + user ``bias``, returning one row per ``kind`` and ``id``.

    Each pass updates movie biases with user biases fixed, then the reverse. ``damping`` acts as a pseudo-count of
    ratings at the mean, which shrinks the bias of users and movies with few ratings toward zero.

    Duplicate ratings are aggregated to one row per user and movie and cached, partitioned by user. Each pass then
    computes user biases within partitions and shuffles only partial sums per movie.
    """
    if passes < 1:
        raise ValueError("The bias model needs at least one pass")
    valid_ratings = filter_valid_ratings(ratings)
    mean, n_rows, n_movies = valid_ratings.agg(
        F.avg("rating"), F.count("*"), F.count_distinct("movie_id")
    ).first()
    global_mean = F.lit(mean).cast("double")
    n = F.col("n")
    user_window = Window.partitionBy("user_id")
    cells = (
        valid_ratings.groupBy("user_id", "movie_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("rating") - global_mean).alias("excess"),
        )
        .repartition(Limits.of(ratings.sparkSession).tasks_for(n_rows), "user_id")
        .withColumn("user_rows", F.sum(n).over(user_window))
        .persist()
    )

    def compute_biases(df: DataFrame, kind: str, fixed_bias: Column) -> DataFrame:
        bias = F.sum(F.col("excess") - n * fixed_bias) / (F.sum(n) + damping)
        return df.groupBy(f"{kind}_id").agg(
            F.sum(n).alias("n_ratings"), bias.alias("bias")
        )

    def join_movie_biases(movies: DataFrame) -> DataFrame:
        return skew_join(
            cells, movies.drop("n_ratings"), "movie_id", table_rows=n_movies
        )

    user_bias = F.sum(F.col("excess") - n * F.col("bias")).over(user_window) / (
        F.col("user_rows") + damping
    )
    try:
        movies = compute_biases(cells, "movie", F.lit(0.0))
        for iteration in range(2, passes + 1):
            movies = compute_biases(
                join_movie_biases(movies).withColumn("user_bias", user_bias),
                "movie",
                F.col("user_bias"),
            )
            if iteration % _PASSES_PER_PLAN == 0 or iteration == passes:
                movies = materialize(movies)
        users = materialize(
            compute_biases(join_movie_biases(movies), "user", F.col("bias"))
        )
    finally:
        cells.unpersist()

    all_biases = users.select(F.lit("user"), "*").union(
        movies.select(F.lit("movie"), "*")
    )
    return all_biases.toDF("kind", "id", "n_ratings", "bias").withColumn(
        "global_mean", global_mean
    )
