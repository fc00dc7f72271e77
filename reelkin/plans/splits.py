"""Queries for the train, validation and test splits and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.split import split_ratings
from reelkin.operators import baselines, metrics, splits
from reelkin.plans.shared import (
    TIME_SPLIT_CTES,
    write_temp_splits,
    random_split,
    load_ratings,
    time_split,
)
from reelkin.sources.scratch import scratch_path
from reelkin.sources.split_folders import read_splits
from reelkin.sources.tables import table_path


def user_shuffle_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Number each user's ratings from 1 in a seeded random order."""
    return splits.number_rows_randomly(load_ratings(spark, folder)).drop("n_rows")


def user_position_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Number each user's ratings chronologically and add the fraction of their ratings preceding each row."""
    return splits.number_rows_by_time(load_ratings(spark, folder)).withColumn(
        "fraction", splits.position_fraction()
    )


USER_POSITION_FRACTION_SQL = f"WITH {TIME_SPLIT_CTES} SELECT *, (position - 1) / n_rows AS fraction FROM numbered"


def split_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Split each user's ratings 40/20/40 chronologically, including low-activity users."""
    numbered_ratings = splits.number_rows_by_time(load_ratings(spark, folder))
    return splits.assign_splits(
        numbered_ratings, splits.SplitRatios(0.4, 0.2, 0.4), min_ratings=1
    )


SPLIT_ASSIGN_SQL = f"""
WITH {TIME_SPLIT_CTES}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN position <= (4 * n_rows + 9) // 10 THEN 'train'
            WHEN position <= (6 * n_rows + 9) // 10 THEN 'val'
            ELSE 'test' END AS split
FROM numbered
"""


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Split active users' ratings 80/10/10 at random, without writing the result."""
    return random_split(spark, folder)


def split_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Split active users' ratings 80/10/10 chronologically, without writing the result."""
    return time_split(spark, folder)


SPLIT_CHRONOLOGICAL_SQL = f"WITH {TIME_SPLIT_CTES} SELECT * FROM labeled"


def split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test rows of the time-based split without the ``split`` column."""
    return splits.select_split(time_split(spark, folder), "test")


SPLIT_SELECT_SQL = (
    f"WITH {TIME_SPLIT_CTES} SELECT * EXCLUDE (split) FROM labeled WHERE split = 'test'"
)


def split_ratings_random(spark: SparkSession, folder: str) -> DataFrame:
    """Write the random split to its three folders and read back the result."""
    return split_ratings(
        spark, table_path(folder, "ratings"), scratch_path(spark, "splits")
    )


def split_ratings_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the time-based split to its three folders and read back the result."""
    return split_ratings(
        spark,
        table_path(folder, "ratings"),
        scratch_path(spark, "splits"),
        by_time=True,
    )


SPLIT_RATINGS_BY_TIME_SQL = SPLIT_CHRONOLOGICAL_SQL


def splits_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the held-out rows of a stored time-based split without scanning its train folder."""
    return splits.held_out(
        read_splits(spark, write_temp_splits(time_split(spark, folder)))
    )


SPLITS_SCAN_SQL = f"WITH {TIME_SPLIT_CTES} SELECT * FROM labeled WHERE split <> 'train'"


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct users in each split."""
    return splits.split_summary(time_split(spark, folder))


SPLIT_SUMMARY_SQL = f"""
WITH {TIME_SPLIT_CTES}
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM labeled GROUP BY split
"""


def splits_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the random split and count each folder's rows and users. The counts match the time-based split."""
    return splits.split_summary(
        read_splits(spark, write_temp_splits(random_split(spark, folder)))
    )


SPLITS_SINK_SQL = SPLIT_SUMMARY_SQL


def split_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each subset of the random split."""
    return splits.split_summary(random_split(spark, folder)).drop("n_users")


SPLIT_ROW_COUNTS_SQL = f"SELECT split, n_rows FROM ({SPLIT_SUMMARY_SQL})"


def split_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users in each subset of the random split."""
    return splits.split_summary(random_split(spark, folder)).drop("n_rows")


SPLIT_USER_COUNTS_SQL = f"SELECT split, n_users FROM ({SPLIT_SUMMARY_SQL})"


def held_out_truth_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's validation and test movies in the time-based split, as ground truth for ranking metrics."""
    return metrics.ground_truth_sets(splits.held_out(time_split(spark, folder)))


HELD_OUT_TRUTH_SETS_SQL = f"""
WITH {TIME_SPLIT_CTES}
SELECT split, user_id, list(DISTINCT movie_id ORDER BY movie_id) AS movies, count(DISTINCT movie_id) AS n_movies
FROM labeled WHERE split <> 'train' AND movie_id IS NOT NULL GROUP BY split, user_id
"""


def truth_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's validation and test movies in the random split."""
    return metrics.ground_truth_sets(splits.held_out(random_split(spark, folder)))


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the validation and test rows that ALS cannot score because of cold-start users or movies."""
    return baselines.cold_start_report(time_split(spark, folder))


COLD_START_REPORT_SQL = f"""
WITH {TIME_SPLIT_CTES},
usable AS (SELECT * FROM labeled WHERE movie_id IS NOT NULL AND isfinite(rating)),
marked AS (
    SELECT *,
           movie_id NOT IN (SELECT movie_id FROM usable WHERE split = 'train') AS cold_movie,
           user_id NOT IN (SELECT user_id FROM usable WHERE split = 'train') AS cold_user
    FROM usable
)
SELECT split,
       count(user_id) AS n_rows,
       count(*) FILTER (cold_movie OR cold_user) AS n_cold_rows,
       n_cold_rows / nullif(n_rows, 0) AS cold_share,
       count(DISTINCT movie_id) FILTER (cold_movie) AS n_cold_movies,
       count(DISTINCT user_id) FILTER (cold_movie OR cold_user) AS n_users_affected
FROM (SELECT unnest(['val', 'test']) AS split) LEFT JOIN marked USING (split) GROUP BY split
"""
