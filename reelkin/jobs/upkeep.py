"""Table maintenance jobs: validate ratings, merge changes and publish recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.concurrency import parallel_map
from reelkin.operators import changes
from reelkin.operators.als.model import AlsSettings
from reelkin.operators.quality import OK, with_verdicts
from reelkin.operators.recommenders import recommend_with_fallback
from reelkin.settings import MIN_ACTIVE_RATINGS, TOP_N
from reelkin.sources.deliveries import parse_movie_lines
from reelkin.sources.published import BatchTable, SnapshotTable
from reelkin.sources.schemas import TABLE_SCHEMAS
from reelkin.sources.tables import write_parquet

log = logging.getLogger(__name__)


def validate_ratings(
    ratings: DataFrame, movies: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows to the clean table and quarantine invalid rows with their ``verdict``. Returns their union."""
    validated = with_verdicts(ratings, movies)
    is_ok = F.col("verdict") == OK
    outputs = [
        (validated.filter(is_ok).drop("verdict"), clean_path),
        (validated.filter(~is_ok), quarantine_path),
    ]
    clean, quarantined = parallel_map(
        ratings.sparkSession, lambda output: write_parquet(*output), outputs
    )
    combined = clean.withColumn("verdict", F.lit(OK)).unionByName(quarantined)
    log.info(
        "Rows per verdict: %s", dict(combined.groupBy("verdict").count().collect())
    )
    return combined


def _ratings_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, changes.VERSION_SCHEMA, changes.winning_versions)


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current ratings from a table of merged change feeds. Rows with no recent changes are only scanned."""
    return changes.live_ratings(
        changes.merge_versions(*_ratings_table(spark, table_path).oldest_and_later())
    )


def merge_rating_feed(
    feed: DataFrame, table_path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Apply a change feed's upserts and deletes to the table at ``table_path`` and return its current ratings.

    ``initial`` seeds a new table and is ignored once the table exists. Conflicts resolve to the latest event time,
    so merges are idempotent and feeds can be applied in any order. Each merge writes only its own changes; every
    32nd merge also compacts all changes into a new copy of the table.
    """
    table = _ratings_table(feed.sparkSession, table_path)
    if initial is not None and table.last_batch() < 0:
        table.append(changes.winning_versions(changes.stored_versions(initial)), 0)
    table.append(
        changes.winning_versions(changes.feed_versions(feed)), table.last_batch() + 1
    )
    return read_current_ratings(feed.sparkSession, table_path)


def catalog_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, f"{TABLE_SCHEMAS['movies']}, status string")


def upsert_movies(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Upsert incoming CSV lines into the catalog at ``table_path`` and return it, with each movie's ``status``.

    Invalid lines are quarantined with their file, line number and ``fault``, partitioned by the catalog ``version``
    they were rejected from. ``initial`` seeds a new catalog and is ignored once the catalog exists.
    """
    table = catalog_table(lines.sparkSession, table_path)
    parsed = parse_movie_lines(lines)
    is_valid = F.col("fault").isNull()
    rejected_path = f"{quarantine_path}/version={table.version() + 1}"
    rejected = write_parquet(
        parsed.filter(~is_valid).select(*lines.columns, "fault"), rejected_path
    )
    existing_movies = (
        initial if initial is not None and table.version() < 0 else table.read()
    )
    table.publish(changes.upsert_movies(existing_movies, parsed.filter(is_valid)))
    log.info(
        "Merged the delivery; %d lines are in quarantine at %s",
        rejected.count(),
        rejected_path,
    )
    return table.read()


def recommendations_table(spark: SparkSession, path: str) -> SnapshotTable:
    schema = "user_id bigint, rank int, source string, movie_id bigint, title string, score double"
    return SnapshotTable(spark, path, schema)


def publish_recommendations(
    ratings: DataFrame,
    movies: DataFrame,
    table_path: str,
    settings: AlsSettings = AlsSettings(),
    n: int = TOP_N,
    min_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Atomically replace all users' recommendations. Readers see the previous snapshot until the publish completes."""
    table = recommendations_table(ratings.sparkSession, table_path)
    table.publish(recommend_with_fallback(ratings, movies, settings, n, min_ratings))
    return table.read()
