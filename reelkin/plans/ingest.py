"""Ingestion and data quality queries: CSV conversion, validation and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.concurrency import parallel_map
from reelkin.functions.values import is_rate_event
from reelkin.jobs import upkeep
from reelkin.jobs.convert import ConversionResult, convert_csv
from reelkin.operators.changes import latest_ratings
from reelkin.operators.quality import audit_integrity
from reelkin.plans.shared import (
    CSV_RECORDS_CTE,
    GENRE_LIST_EXPR,
    stage_raw_csv,
    load_ratings,
)
from reelkin.sources.csv_files import read_csv
from reelkin.sources.deliveries import build_part_headers
from reelkin.sources.schemas import CSV_HEADERS, LINE_TABLES
from reelkin.sources.scratch import scratch_path
from reelkin.sources.tables import (
    to_ratings_schema,
    read_ratings,
    read_table,
    create_local_df,
    table_path,
)


def _convert_dataset(
    spark: SparkSession, folder: str, dataset: str
) -> ConversionResult:
    return convert_csv(spark, stage_raw_csv(spark, folder, dataset), dataset=dataset)


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ratings CSV files directly with an explicit schema."""
    return read_csv(spark, stage_raw_csv(spark, folder, "ratings"))


CSV_SCAN_TYPED_SQL = f"""
WITH {CSV_RECORDS_CTE.format(lines="rating_lines")}
SELECT numbers[1] AS user_id, numbers[2] AS movie_id, try_cast(fields[3] AS DOUBLE) AS rating, numbers[4] AS ts
FROM records
"""


def ratings_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw ratings CSV files to Parquet and read back the result."""
    return _convert_dataset(spark, folder, "ratings").rows


RATINGS_CSV_TO_PARQUET_SQL = CSV_SCAN_TYPED_SQL


def movies_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw movies CSV files to Parquet, preserving quoted titles and parsing genres into arrays."""
    return _convert_dataset(spark, folder, "movies").rows


MOVIES_CSV_TO_PARQUET_SQL = f"""
WITH {CSV_RECORDS_CTE.format(lines="movie_lines")}
SELECT numbers[1] AS movie_id, fields[2] AS title, {GENRE_LIST_EXPR.format(genres="fields[3]")} AS genres FROM records
"""


def tags_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw tags CSV files to Parquet, preserving the tag text."""
    return _convert_dataset(spark, folder, "tags").rows


TAGS_CSV_TO_PARQUET_SQL = f"""
WITH {CSV_RECORDS_CTE.format(lines="tag_lines")}
SELECT numbers[1] AS user_id, numbers[2] AS movie_id, fields[3] AS tag, numbers[4] AS ts FROM records
"""


def links_csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw CSV files of external movie IDs to Parquet, preserving leading zeros."""
    return _convert_dataset(spark, folder, "links").rows


LINKS_CSV_TO_PARQUET_SQL = f"""
WITH {CSV_RECORDS_CTE.format(lines="link_lines")}
SELECT numbers[1] AS movie_id, fields[2] AS imdb_id, numbers[3] AS tmdb_id FROM records
"""


def csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw ratings and report the record count, bytes read and written, and compression ratio."""
    result = _convert_dataset(spark, folder, "ratings")
    schema = "n_records bigint, csv_bytes bigint, parquet_bytes bigint, ratio double"
    return create_local_df(
        spark,
        [(result.n_records, result.csv_bytes, result.parquet_bytes, result.ratio)],
        schema,
    )


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw movies, tags and links in parallel, and count records per dataset and movie."""

    def load_movie_ids(dataset: str) -> DataFrame:
        return _convert_dataset(spark, folder, dataset).rows.select(
            F.lit(dataset).alias("dataset"), "movie_id"
        )

    movies, tags, links = parallel_map(
        spark, load_movie_ids, ["movies", "tags", "links"]
    )
    return (
        movies.union(tags)
        .union(links)
        .groupBy("dataset", "movie_id")
        .agg(F.count("*").alias("n_records"))
    )


CATALOG_INGEST_SQL = f"""
SELECT dataset, movie_id, count(*) AS n_records
FROM (
    SELECT 'movies' AS dataset, movie_id FROM ({MOVIES_CSV_TO_PARQUET_SQL})
    UNION ALL SELECT 'tags', movie_id FROM ({TAGS_CSV_TO_PARQUET_SQL})
    UNION ALL SELECT 'links', movie_id FROM ({LINKS_CSV_TO_PARQUET_SQL})
)
GROUP BY ALL
"""


def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the size of each raw CSV dataset with that of its Parquet copy."""

    def measure_storage(dataset: str) -> tuple:
        result = _convert_dataset(spark, folder, dataset)
        # Exclude headers added when splitting a large file into part files, as they are not in the source data.
        n_added_headers = build_part_headers(
            read_table(spark, folder, LINE_TABLES[dataset]), dataset
        ).count()
        csv_bytes = result.csv_bytes and result.csv_bytes - n_added_headers * (
            len(CSV_HEADERS[dataset]) + 1
        )
        return (
            dataset,
            result.n_files,
            result.n_records,
            csv_bytes,
            result.parquet_bytes,
        )

    schema = "dataset string, n_files bigint, n_records bigint, csv_bytes bigint, parquet_bytes bigint"
    sizes = create_local_df(
        spark, parallel_map(spark, measure_storage, CSV_HEADERS), schema
    )
    return sizes.withColumn("ratio", F.try_divide("csv_bytes", "parquet_bytes"))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet ratings table with the same reader the jobs use."""
    return read_ratings(spark, table_path(folder, "ratings"))


PARQUET_SCAN_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings"


def ratings_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed's rate events and map them to the ratings schema, using ``received_at`` as the timestamp."""
    events = (
        read_table(spark, folder, "rating_feed")
        .filter(is_rate_event())
        .dropDuplicates(["event_id"])
    )
    return to_ratings_schema(events, "user_id", "movie_id", "rating", "received_at")


RATINGS_NORMALIZE_SQL = """
SELECT user_id, movie_id, rating, floor(epoch(received_at))::BIGINT AS ts
FROM (SELECT DISTINCT * FROM rating_feed) WHERE op = 'rate'
"""


def ratings_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the ratings and read back every row, with its result, from the clean and quarantine tables."""
    output_paths = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")
    return upkeep.validate_ratings(
        load_ratings(spark, folder), read_table(spark, folder, "movies"), *output_paths
    )


RATINGS_VALIDATE_SQL = """
SELECT *,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN movie_id IS NULL THEN 'missing_movie'
            WHEN rating IS NULL THEN 'missing_rating'
            WHEN ts IS NULL THEN 'missing_time'
            WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            ELSE 'ok' END AS verdict
FROM ratings
"""


def ratings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating for each user and movie."""
    return latest_ratings(load_ratings(spark, folder))


RATINGS_LATEST_SQL = """
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""


def ratings_merge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into a stored copy of the ratings."""
    feed = read_table(spark, folder, "rating_feed")
    return upkeep.merge_rating_feed(
        feed, scratch_path(spark, "ratings"), initial=load_ratings(spark, folder)
    )


RATINGS_MERGE_FEED_SQL = """
WITH versions AS (
    SELECT user_id, movie_id, rating, ts, event_id, op FROM rating_feed WHERE op IN ('rate', 'delete')
    UNION ALL SELECT user_id, movie_id, rating, ts, NULL, 'rate' FROM ratings
)
SELECT user_id, movie_id, rating, ts, event_id
FROM versions WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY op = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC NULLS LAST
)
"""


def movies_merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected movies into a stored copy of the catalog."""
    raw_lines = read_table(spark, folder, "movie_lines")
    movies = read_table(spark, folder, "movies")
    return upkeep.upsert_movies(
        raw_lines,
        scratch_path(spark, "catalog"),
        scratch_path(spark, "quarantine"),
        movies,
    )


MOVIES_MERGE_DELIVERY_SQL = f"""
WITH {CSV_RECORDS_CTE.format(lines="movie_lines")},
delivered AS (
    SELECT numbers[1] AS movie_id, fields[2] AS title, fields[3] AS genres
    FROM records
    WHERE numbers[1] IS NOT NULL AND regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*)){{3}}')
    QUALIFY row_number() OVER (PARTITION BY numbers[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT d.*,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'unchanged' END AS status
FROM delivered d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL SELECT *, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)
"""


def dataset_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute thirteen integrity counts to check the dataset against its documentation."""
    return audit_integrity(
        *(
            read_table(spark, folder, name)
            for name in ("ratings", "tags", "movies", "links")
        )
    )


DATASET_INTEGRITY_AUDIT_SQL = """
SELECT 'ratings' AS measure, count(*) AS n FROM ratings
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM ratings
UNION ALL SELECT 'users_under_20', count(user_id) FROM (SELECT user_id FROM ratings GROUP BY 1 HAVING count(*) < 20)
UNION ALL SELECT 'repeated_keys', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(*) > 1
)
UNION ALL SELECT 'rated_unknown', count(DISTINCT movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'tagged_unknown', count(DISTINCT movie_id) FROM tags ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'linked_unknown', count(DISTINCT movie_id) FROM links ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'movies_unused', count(*)
    FROM movies ANTI JOIN ratings USING (movie_id) ANTI JOIN tags USING (movie_id)
UNION ALL SELECT 'movies_unlinked', count(*) FROM movies ANTI JOIN links USING (movie_id)
UNION ALL SELECT 'taggers_without_ratings', count(DISTINCT user_id) FROM tags ANTI JOIN ratings USING (user_id)
"""
