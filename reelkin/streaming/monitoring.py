"""Streaming jobs that monitor recommender performance on live data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.values import WEEK_SECONDS, all_not_null, is_rate_event
from reelkin.operators.als.model import FactorModel
from reelkin.operators.served import deduplicate_entries
from reelkin.operators.splits import filter_valid_ratings
from reelkin.sources.published import BatchTable
from reelkin.streaming.job import AppendingJob, UpdatingJob


class RecommendationHits(AppendingJob):
    """Joins served lists with the rating feed to find hits: recommended movies that the user rates within a week.

    Either side may arrive first and there is no watermark, so both stay in the join state. The join key is user,
    movie and week, which reduces skew from heavy users and avoids matching events against much older lists.
    """

    schema = (
        "list_id bigint, event_id bigint, model_name string, user_id bigint, movie_id bigint, "
        "rank int, rating double, delay_seconds bigint"
    )

    def transform(self, served_lists: DataFrame, feed: DataFrame) -> DataFrame:
        def week_index(ts_col: str) -> Column:
            return F.expr(f"{ts_col} div {WEEK_SECONDS}")

        recommendations = deduplicate_entries(served_lists).withColumn(
            "week", week_index("served_ts")
        )
        events = (
            feed.filter(is_rate_event() & all_not_null("user_id", "movie_id", "ts"))
            .select("event_id", "user_id", "movie_id", "rating", "ts")
            .dropDuplicates(["event_id"])
            .withColumn(
                "week", F.explode(F.array(week_index("ts"), week_index("ts") - 1))
            )
        )
        return (
            recommendations.join(events, ["user_id", "movie_id", "week"])
            .withColumn("delay_seconds", F.col("ts") - F.col("served_ts"))
            .filter(F.col("delay_seconds").between(0, WEEK_SECONDS - 1))
            .select(
                "list_id",
                "event_id",
                "model_name",
                "user_id",
                "movie_id",
                "rank",
                "rating",
                "delay_seconds",
            )
        )


class RatingScorer(UpdatingJob):
    """Scores each incoming rating once with a saved factor model to monitor prediction error on live data."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str) -> None:
        super().__init__(spark, folder)
        self._model = FactorModel.load(spark, model_folder)
        schema = "event_id bigint, user_id bigint, movie_id bigint, rating double, prediction double"
        self._scored = BatchTable(spark, f"{folder}/scored", schema)

    def transform(self, feed: DataFrame) -> DataFrame:
        events = filter_valid_ratings(feed.filter(is_rate_event())).select(
            "event_id", "user_id", "movie_id", "rating"
        )
        return events.dropDuplicates(["event_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._scored.append(self._model.predict(batch), batch_id)

    def result(self) -> DataFrame:
        return self._scored.read()
