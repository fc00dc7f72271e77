"""Compare and combine the popularity and ALS recommenders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import intersection_size
from reelkin.operators import popularity
from reelkin.operators.activity import (
    filter_active_user_ratings,
    filter_light_user_ratings,
)
from reelkin.operators.als.model import AlsSettings, FactorModel
from reelkin.operators.als.training import Trainer, fit, with_new_users
from reelkin.operators.als.tuning import ranking_quality
from reelkin.operators.metrics import prediction_error
from reelkin.operators.skew import (
    NARROW_ROW_BYTES,
    skew_join,
    disable_broadcast,
    aggregate_by_key,
)
from reelkin.operators.splits import (
    SplitRatios,
    number_rows_by_time,
    select_split,
    split_by_time,
    filter_valid_ratings,
)
from reelkin.settings import MIN_ACTIVE_RATINGS, TOP_N
from reelkin.sources.schemas import RATING_COLUMNS
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df


def _training_counts(model: FactorModel) -> DataFrame:
    return model.movies.select(F.col("id").alias("movie_id"), "n_ratings")


def compare_models(
    labeled: DataFrame, settings: AlsSettings = AlsSettings(), n: int = TOP_N
) -> DataFrame:
    """Evaluate both models on the test rows of the same stored split, returning one row per ``model``."""
    valid_ratings = filter_valid_ratings(labeled)
    test = select_split(valid_ratings, "test")
    model = fit(select_split(valid_ratings, "train"), settings)
    rmse = prediction_error(model.predict(test)).select("rmse").scalar()
    als_metrics = ranking_quality(model, test, n).withColumns(
        {"model": F.lit("als"), "k": F.lit(n), "rmse": rmse}
    )
    baseline = select_split(popularity.evaluate(valid_ratings, n), "test").select(
        F.lit("popularity").alias("model"), "*"
    )
    n_scored_users = F.when(F.col("k") > 0, F.col("n_users")).otherwise(0)
    return baseline.withColumn("n_users", n_scored_users).unionByName(
        als_metrics, allowMissingColumns=True
    )


def compare_seen_exclusion(
    labeled: DataFrame, settings: AlsSettings = AlsSettings(), n: int = TOP_N
) -> DataFrame:
    """Compute each model's precision on a stored split's unseen test movies, with and without excluding seen movies.

    ``n_seen`` counts recommendations of movies that the user already rated in the training split.
    """
    valid_ratings = filter_valid_ratings(labeled)
    trainer = Trainer(select_split(valid_ratings, "train"))
    model = trainer.fit(settings)
    counts = _training_counts(model)
    users = model.users.select(F.col("id").alias("user_id"))
    recs_by_variant = {
        ("popularity", False): popularity.cross_join_top_movies(
            popularity.top_movies_from_counts(counts, n), users
        ),
        ("popularity", True): popularity.recommend_unseen(counts, trainer.cells, n),
        ("als", False): model.recommend(n),
        ("als", True): model.recommend(n, exclude=trainer.cells),
    }
    variant_cols = ["model", "exclude_seen"]
    variant_dfs = [
        recs.select(*map(F.lit, key), "user_id", "movie_id")
        for key, recs in recs_by_variant.items()
    ]
    all_recs = reduce(DataFrame.union, variant_dfs).toDF(
        *variant_cols, "user_id", "movie_id"
    )

    in_train = (F.col("split") == "train").alias("in_train")
    user_movies = valid_ratings.filter(F.col("split") != "val").select(
        "user_id", "movie_id", in_train
    )
    histories = aggregate_by_key(user_movies, ["user_id"], _seen_and_new_movies)
    scored_users = materialize(
        histories.filter((F.size("seen") > 0) & (F.size("new") > 0))
    )
    n_hits, n_seen = (
        F.sum(intersection_size(F.col(name), F.col("listed")))
        for name in ("new", "seen")
    )
    totals = (
        all_recs.groupBy(*variant_cols, "user_id")
        .agg(F.collect_list("movie_id").alias("listed"))
        .join(disable_broadcast(scored_users), "user_id")
        .groupBy(variant_cols)
        .agg(n_hits.alias("n_hits"), n_seen.alias("n_seen"))
    )
    return (
        create_local_df(
            labeled.sparkSession, recs_by_variant, "model string, exclude_seen boolean"
        )
        .withColumn("n_users", scored_users.agg(F.count("*")).scalar())
        .join(totals, variant_cols, "left")
        .fillna(0)
        .withColumn("precision_at_k", F.try_divide("n_hits", n * F.col("n_users")))
    )


def _seen_and_new_movies(user_movies: DataFrame) -> DataFrame:
    """Collect each user's distinct movies into ``seen`` (rated in train) and ``new`` (rated only outside train)."""
    deduplicated = user_movies.groupBy("user_id", "movie_id").agg(
        F.bool_or("in_train").alias("in_train")
    )
    seen, new = (
        F.collect_list(F.when(F.col("in_train") == flag, F.col("movie_id")))
        for flag in (True, False)
    )
    return deduplicated.groupBy("user_id").agg(seen.alias("seen"), new.alias("new"))


def predict_light_users(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    min_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Predict the latest 20% of each light user's ratings by folding the rest into a model fit on active users."""
    model = fit(
        select_split(split_by_time(ratings, min_ratings=min_ratings), "train"), settings
    )
    in_train = SplitRatios().label(F.col("position"), F.col("n_rows")) == "train"
    light_ratings = filter_valid_ratings(
        number_rows_by_time(filter_light_user_ratings(ratings, min_ratings))
    )
    labeled = materialize(
        light_ratings.select(*RATING_COLUMNS, in_train.alias("known")), compact=True
    )
    is_known = F.col("known")
    return with_new_users(model, labeled.filter(is_known)).predict(
        labeled.filter(~is_known).select(RATING_COLUMNS)
    )


def recommend_with_fallback(
    ratings: DataFrame,
    movies: DataFrame,
    settings: AlsSettings = AlsSettings(),
    n: int = TOP_N,
    min_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Recommend ``n`` unseen movies with titles per user using ALS, falling back to popularity for cold-start users."""
    model = fit(filter_active_user_ratings(ratings, min_ratings), settings)
    als_users = model.users.select(F.col("id").alias("user_id"))
    als_history, fallback_history = (
        skew_join(
            ratings.select("user_id", "movie_id"),
            als_users,
            "user_id",
            how,
            table_rows=model.n_users,
        )
        for how in ("left_semi", "left_anti")
    )
    personalized = model.recommend(n, exclude=als_history).withColumn(
        "source", F.lit("als")
    )
    fallback = popularity.recommend_unseen(_training_counts(model), fallback_history, n)
    fallback = fallback.withColumns(
        {"score": F.col("n_ratings").cast("double"), "source": F.lit("popularity")}
    )

    titles = movies.select("movie_id", "title")
    n_titles, mean_bytes = titles.agg(
        F.count("*"), F.zeroifnull(F.ceil(F.avg(F.octet_length("title"))))
    ).first()
    recs = personalized.unionByName(fallback.drop("n_ratings"))
    enriched = skew_join(
        recs,
        titles,
        "movie_id",
        "left",
        table_rows=n_titles,
        row_bytes=NARROW_ROW_BYTES + mean_bytes,
    )
    return enriched.select("user_id", "rank", "source", "movie_id", "title", "score")
