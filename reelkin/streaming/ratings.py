"""Streaming jobs that ingest ratings, maintain their current state, and emit notifications for newly active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import changes
from reelkin.operators.activity import count_ratings_by
from reelkin.settings import MIN_ACTIVE_RATINGS, MIN_HEAVY_RATINGS
from reelkin.sources.published import BatchTable
from reelkin.sources.schemas import RATING_COLUMNS, TABLE_SCHEMAS
from reelkin.streaming.job import AppendingJob, UpdatingJob


class RatingsIngest(AppendingJob):
    """Converts incoming ratings CSV files to Parquet, processing each line exactly once across restarts."""

    schema = f"file_name string, {TABLE_SCHEMAS['ratings']}"

    def transform(self, raw_ratings: DataFrame) -> DataFrame:
        return raw_ratings.select("file_name", *RATING_COLUMNS)


class CurrentRatings(UpdatingJob):
    """Maintains the current rating per user and movie from a feed with late, duplicate or out-of-order events."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._versions = BatchTable(
            spark,
            f"{base_dir}/versions",
            changes.VERSION_SCHEMA,
            changes.winning_versions,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return changes.feed_versions(feed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._versions.append(changes.winning_versions(batch), batch_id)

    def result(self) -> DataFrame:
        return changes.live_ratings(self._versions.read())


class ActiveUserNotifications(UpdatingJob):
    """Emits one notification per user and threshold, in the micro-batch where their rating row count reaches it."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        thresholds: Sequence[int] = (MIN_ACTIVE_RATINGS, MIN_HEAVY_RATINGS),
    ) -> None:
        super().__init__(spark, base_dir)
        self._thresholds = list(thresholds)
        self._notices = BatchTable(
            spark, f"{base_dir}/notices", "user_id bigint, min_ratings int"
        )

    def transform(self, ratings: DataFrame) -> DataFrame:
        counts = count_ratings_by(ratings, "user_id").withColumn(
            "min_ratings", F.explode(F.lit(self._thresholds))
        )
        return counts.filter(F.col("n_ratings") >= F.col("min_ratings")).drop(
            "n_ratings"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._notices.append(
            batch.join(self._notices.read(), batch.columns, "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self._notices.read()
