"""ALS queries and the end-to-end study. Unless noted, queries use the time-based split and the best hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.evaluate import evaluate_als, evaluate_both
from reelkin.jobs.study import StudyPipeline
from reelkin.jobs.upkeep import publish_recommendations
from reelkin.operators.als.training import Trainer, fit
from reelkin.operators.als.tuning import Grid, GridSearch
from reelkin.operators.recommenders import compare_seen_exclusion, predict_light_users
from reelkin.operators.splits import held_out, select_split, filter_valid_ratings
from reelkin.plans.shared import (
    write_temp_splits,
    random_split,
    load_ratings,
    time_split,
)
from reelkin.sources.csv_files import write_csv
from reelkin.sources.schemas import CSV_HEADERS, RATING_COLUMNS
from reelkin.sources.scratch import materialize, scratch_path
from reelkin.sources.tables import read_table


def _predict_held_out(splits_df: DataFrame) -> DataFrame:
    valid_ratings = materialize(
        filter_valid_ratings(splits_df).select("split", *RATING_COLUMNS)
    )
    return fit(select_split(valid_ratings, "train")).predict(held_out(valid_ratings))


def _run_grid_search(splits_df: DataFrame, grid: Grid) -> DataFrame:
    valid_ratings = materialize(filter_valid_ratings(splits_df).drop("ts"))
    return GridSearch(
        select_split(valid_ratings, "train"), select_split(valid_ratings, "val"), grid
    ).report()


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latent factors of every user and movie in the training set."""
    return fit(select_split(time_split(spark, folder), "train")).vectors()


def als_predict_held_out(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation and test ratings for users and movies present in the training set."""
    return _predict_held_out(time_split(spark, folder))


def als_grid_search_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Report validation RMSE for eight combinations of rank, regularization and iterations, flagging the best."""
    return _run_grid_search(
        time_split(spark, folder), Grid(ranks=(50, 100), max_iters=(10, 20))
    )


def als_tune_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Tune over four ranks and two regularization values by validation RMSE, and evaluate the best on the test set."""
    return evaluate_als(spark, write_temp_splits(time_split(spark, folder)))


def als_recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top 100 movies for each training user, including movies they have already rated."""
    return fit(select_split(time_split(spark, folder), "train")).recommend()


def als_recommend_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top 100 movies for each training user, excluding those they rated in the training set."""
    trainer = Trainer(select_split(time_split(spark, folder), "train"))
    return trainer.fit().recommend(exclude=trainer.cells)


def als_implicit_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the 100 unseen movies each training user is most likely to rate, using implicit-feedback ALS."""
    trainer = Trainer(
        select_split(time_split(spark, folder), "train"), implicit_alpha=1.0
    )
    return trainer.fit().recommend(exclude=trainer.cells)


def als_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbors in latent factor space for each movie in the training set."""
    return fit(select_split(time_split(spark, folder), "train")).similar_movies()


def als_fold_in_users(spark: SparkSession, folder: str) -> DataFrame:
    """Fold in the users excluded by the activity filter and predict their ratings without retraining."""
    return predict_light_users(load_ratings(spark, folder))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the popularity baseline and the ALS model on the same stored test split."""
    return evaluate_both(spark, write_temp_splits(time_split(spark, folder)))


def seen_exclusion_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each recommender's test precision with and without already-rated movies."""
    return compare_seen_exclusion(materialize(time_split(spark, folder).drop("ts")))


def recommendations_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Publish 100 unseen movies per user: personalized for active users, with a popularity fallback for the rest."""
    ratings = load_ratings(spark, folder)
    movies = read_table(spark, folder, "movies")
    return publish_recommendations(
        ratings, movies, scratch_path(spark, "recommendations")
    )


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ALS on the random split and return the latent factors."""
    return fit(select_split(random_split(spark, folder), "train")).vectors()


def als_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation and test ratings for the random split."""
    return _predict_held_out(random_split(spark, folder))


def als_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default grid search on the random split and report every trial."""
    return _run_grid_search(random_split(spark, folder), Grid())


def als_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top 100 movies for each training user in the random split."""
    return fit(select_split(random_split(spark, folder), "train")).recommend()


def als_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Search the default grid on the random split and report the best model's test RMSE, precision, MAP and NDCG."""
    return evaluate_als(spark, write_temp_splits(random_split(spark, folder)))


def full_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ratings as gzipped CSV, run the full study pipeline on the export, and return its summary."""
    study_folder = scratch_path(spark, "study")
    ratings_csv = f"{study_folder}/ratings.csv"
    write_csv(
        load_ratings(spark, folder).toDF(*CSV_HEADERS["ratings"].split(",")),
        ratings_csv,
        compact=True,
    )
    return StudyPipeline(spark, ratings_csv, study_folder).run()
