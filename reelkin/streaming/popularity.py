"""Popularity rankings updated incrementally from the rating feed. Events are deduplicated by ``event_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.values import WEEK_SECONDS, is_rate_event, week_start
from reelkin.operators.popularity import popularity_order, top_movies_from_counts
from reelkin.operators.top import top_per_group
from reelkin.settings import TOP_N
from reelkin.sources.published import BatchTable, SnapshotTable
from reelkin.sources.schemas import TABLE_SCHEMAS
from reelkin.streaming.job import UpdatingJob


def _distinct_rate_events(feed: DataFrame) -> DataFrame:
    return feed.filter(is_rate_event() & F.col("movie_id").isNotNull()).dropDuplicates(
        ["event_id"]
    )


class PopularMovies(UpdatingJob):
    """Publishes the most-rated movies after every batch.

    Counts never decrease, so the only candidates are the previous top N and the movies updated in the batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, n: int = TOP_N) -> None:
        super().__init__(spark, folder)
        self._n = n
        self._list = SnapshotTable(
            spark, f"{folder}/list", "rank int, movie_id bigint, n_ratings bigint"
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            _distinct_rate_events(feed)
            .groupBy("movie_id")
            .agg(F.count("*").alias("n_ratings"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(self._list.read().drop("rank"))
        counts = candidates.groupBy("movie_id").agg(
            F.max("n_ratings").alias("n_ratings")
        )
        self._list.publish(top_movies_from_counts(counts, self._n), batch_id)

    def result(self) -> DataFrame:
        return self._list.read()


class WeeklyTopMovies(UpdatingJob):
    """Maintains each week's most-rated movies by event time.

    An event is quarantined if its event time is null or more than a week from when it was first received. Unlike a
    watermark, this check depends only on the event itself and not on arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = TOP_N) -> None:
        super().__init__(spark, folder)
        self._n = n
        count_schema = "movie_id bigint, n_ratings bigint"
        self._counts = BatchTable(
            spark,
            f"{folder}/counts",
            f"week_start date, {count_schema}",
            _weekly_totals,
        )
        self._lists = SnapshotTable(
            spark, f"{folder}/lists", f"week_start date, rank int, {count_schema}"
        )
        self._untimely = BatchTable(
            spark, f"{folder}/untimely", TABLE_SCHEMAS["rating_feed"]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        received_ts = F.unix_seconds("received_at")
        is_timely = F.col("ts").between(
            received_ts - WEEK_SECONDS, received_ts + WEEK_SECONDS
        )
        return _distinct_rate_events(feed).withColumn(
            "week_start", F.when(is_timely, week_start(F.col("ts")))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_timely = F.col("week_start").isNotNull()
        self._untimely.append(batch.filter(~is_timely).drop("week_start"), batch_id)
        self._counts.append(
            _weekly_totals(batch.filter(is_timely).withColumn("n_ratings", F.lit(1))),
            batch_id,
        )

        affected_weeks = batch.select("week_start").distinct()
        counts = _weekly_totals(
            self._counts.entries().join(affected_weeks, "week_start", "left_semi")
        )
        reranked = top_per_group(counts, ["week_start"], popularity_order(), self._n)
        self._lists.publish(
            self._lists.read()
            .join(affected_weeks, "week_start", "left_anti")
            .unionByName(reranked),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._lists.read()

    def untimely_events(self) -> DataFrame:
        return self._untimely.read()


def _weekly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("week_start", "movie_id").agg(
        F.sum("n_ratings").alias("n_ratings")
    )
