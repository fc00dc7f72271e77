"""Split stored ratings into train, validation and test directories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.splits import (
    SplitRatios,
    split_at_random,
    split_by_time,
    split_summary,
)
from reelkin.settings import MIN_ACTIVE_RATINGS, SEED, TRAIN_FILES
from reelkin.sources.files import require_disjoint_paths
from reelkin.sources.split_folders import SPLITS, read_splits, write_splits
from reelkin.sources.tables import read_ratings

log = logging.getLogger(__name__)


def split_ratings(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    ratios: SplitRatios = SplitRatios(),
    *,
    by_time: bool = False,
    seed: int = SEED,
    min_ratings: int = MIN_ACTIVE_RATINGS,
    train_files: int | None = TRAIN_FILES,
) -> DataFrame:
    """Split each active user's ratings randomly or chronologically, write the splits and return the written rows."""
    for name in SPLITS:
        require_disjoint_paths(spark, ratings_path, f"{output_dir}/{name}")
    ratings = read_ratings(spark, ratings_path)
    if by_time:
        write_splits(
            split_by_time(ratings, ratios, min_ratings), output_dir, train_files
        )
    else:
        write_splits(
            split_at_random(ratings, ratios, min_ratings, seed), output_dir, train_files
        )
    splits = read_splits(spark, output_dir)
    for split, n_rows, n_users in split_summary(splits).take(len(SPLITS)):
        log.info("Split %s holds %d rows of %d users", split, n_rows, n_users)
    return splits
