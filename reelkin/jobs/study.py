"""Restartable end-to-end pipeline: convert the ratings CSV, find similar users, split and evaluate recommenders."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.jobs.convert import convert_csv
from reelkin.jobs.evaluate import evaluate_als, evaluate_popularity
from reelkin.jobs.split import split_ratings
from reelkin.jobs.twins import (
    COMPARISON_SCHEMA,
    cohort_names,
    find_twins,
    read_twins,
    validate_twins,
)
from reelkin.operators.als.tuning import BEST_KNOWN, Grid
from reelkin.operators.splits import select_split
from reelkin.settings import MIN_ACTIVE_RATINGS, MIN_HEAVY_RATINGS, TRAIN_FILES
from reelkin.sources.csv_files import read_inferred_csv
from reelkin.sources.files import StoredPath
from reelkin.sources.published import COMMIT_MARKER
from reelkin.sources.scratch import scratch_scope
from reelkin.sources.split_folders import SPLITS, read_splits
from reelkin.sources.tables import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage's output directory and upstream dependencies."""

    output: str
    needs: tuple[str, ...] = ()


STAGES = {
    "convert": Stage("ratings.parquet"),
    "twins": Stage("twin_pairs.csv", ("convert",)),
    "correlate": Stage("correlation_comparison.csv", ("convert", "twins")),
    "split": Stage("splits", ("convert",)),
    "popularity": Stage("popularity_scores.parquet", ("split",)),
    "als": Stage("als_scores.parquet", ("split",)),
}


@dataclass(frozen=True)
class StudyPipeline:
    """Pipeline whose stages share data only through files under ``folder`` and write a commit marker on completion."""

    spark: SparkSession
    ratings_csv: str
    folder: str
    grid: Grid = BEST_KNOWN
    min_active_ratings: int = MIN_ACTIVE_RATINGS
    min_heavy_ratings: int = MIN_HEAVY_RATINGS
    train_files: int | None = TRAIN_FILES

    def output(self, stage: str) -> str:
        return f"{self.folder}/{STAGES[stage].output}"

    def _marker(self, stage: str) -> StoredPath:
        return StoredPath(self.spark, f"{self.output(stage)}/{COMMIT_MARKER}")

    def _start_marker(self, stage: str) -> StoredPath:
        return StoredPath(self.spark, f"{self.folder}/_started/{stage}")

    def is_finished(self, stage: str) -> bool:
        """Check whether the stage's latest run completed and is up to date with all its upstream stages."""
        marker = self._marker(stage)
        dependencies = STAGES[stage].needs
        if not marker.exists() or not all(map(self.is_finished, dependencies)):
            return False
        prior_markers = [self._start_marker(stage), *map(self._marker, dependencies)]
        return all(
            prior.modified_at() <= marker.modified_at()
            for prior in prior_markers
            if prior.exists()
        )

    def run(self) -> DataFrame:
        """Run all unfinished stages, overwriting any partial output, and return the summary."""
        for stage in STAGES:
            if self.is_finished(stage):
                log.info("Stage %s is already finished", stage)
            else:
                self.run_stage(stage)
        return self.summary()

    def run_stage(self, stage: str) -> None:
        """Run a single stage, even if it has already finished."""
        for dep in STAGES[stage].needs:
            if not self.is_finished(dep):
                raise FileNotFoundError(
                    f"Stage '{stage}' reads {self.output(dep)}, which is missing or out of date: run '{dep}' first"
                )
        log.info("Running stage %s", stage)
        self._start_marker(stage).touch()
        with scratch_scope(self.spark):
            self._jobs()[stage](
                *map(self.output, STAGES[stage].needs), self.output(stage)
            )
        self._marker(stage).touch()

    def _jobs(self) -> dict[str, Callable[..., object]]:
        """Map each stage name to a callable that takes its input paths followed by its output path."""
        spark = self.spark
        return {
            "convert": lambda out: convert_csv(spark, self.ratings_csv, out),
            "twins": lambda ratings, out: find_twins(
                spark, ratings, out, min_ratings=self.min_heavy_ratings
            ),
            "correlate": lambda ratings, pairs, out: validate_twins(
                spark, ratings, pairs, out
            ),
            "split": lambda ratings, out: split_ratings(
                spark,
                ratings,
                out,
                min_ratings=self.min_active_ratings,
                train_files=self.train_files,
            ),
            "popularity": lambda splits, out: write_parquet(
                evaluate_popularity(spark, splits), out
            ),
            "als": lambda splits, out: write_parquet(
                evaluate_als(spark, splits, grid=self.grid), out
            ),
        }

    def summary(self) -> DataFrame:
        """Build a single-row summary of counts, correlations and test metrics from the stage outputs."""
        spark = self.spark
        correlations = read_inferred_csv(
            spark, self.output("correlate"), COMPARISON_SCHEMA
        )
        ratings, popularity, als = (
            spark.read.parquet(self.output(s)) for s in ("convert", "popularity", "als")
        )

        def count_rows(df: DataFrame) -> Column:
            return df.agg(F.count("*")).scalar()

        top_pairs_mean, random_pairs_mean = (
            correlations.filter(F.col("pair_type") == name)
            .select("avg_correlation")
            .scalar()
            for name in cohort_names()
        )
        split_counts = read_splits(spark, self.output("split")).agg(
            F.count_distinct("user_id").alias("n_active_users"),
            *(F.count_if(F.col("split") == name).alias(f"n_{name}") for name in SPLITS),
        )
        return split_counts.select(
            count_rows(ratings).alias("n_ratings"),
            "*",
            count_rows(read_twins(spark, self.output("twins"))).alias("n_twin_pairs"),
            top_pairs_mean.alias("twin_correlation"),
            random_pairs_mean.alias("random_correlation"),
            select_split(popularity, "test")
            .select("ndcg_at_k")
            .scalar()
            .alias("popularity_ndcg"),
            als.select("ndcg_at_k").scalar().alias("als_ndcg"),
            als.select("test_rmse").scalar().alias("als_rmse"),
        )
