"""Tests for CSV conversion, validation and merges. The malformed lines are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelkin.jobs import convert, upkeep
from reelkin.plans import ingest
from reelkin.sources.csv_files import read_csv, write_csv
from reelkin.sources.deliveries import write_partitioned_csv
from reelkin.sources.schemas import LINE_TABLES
from reelkin.sources.tables import read_ratings, create_local_df
from tests.support import assert_same_rows, connect_duckdb, table

RATINGS_CSV = """userId,movieId,rating,timestamp
1,10,4.0,1000
2,x,3.5,1001

3,30
4,40,2.0,2147483648
5,50,1.0,1004,extra
"""
RATINGS = [
    (1, 10, 4.0, 1000),
    (2, None, 3.5, 1001),
    (3, 30, None, None),
    (4, 40, 2.0, 2**31),
    (5, 50, 1.0, 1004),
]


@pytest.fixture
def ratings_csv(tmp_path):
    (tmp_path / "ratings.csv").write_text(RATINGS_CSV)
    return str(tmp_path / "ratings.csv")


def test_conversion_writes_snappy_parquet_next_to_source_and_is_idempotent(
    spark, ratings_csv, tmp_path
):
    convert.convert_csv(spark, ratings_csv)
    result = convert.convert_csv(spark, ratings_csv)
    files = list((tmp_path / "ratings.parquet").glob("*.parquet"))
    assert_same_rows(result.rows, RATINGS)
    assert (result.n_records, result.n_files, result.csv_bytes) == (
        5,
        1,
        len(RATINGS_CSV),
    )
    assert result.parquet_bytes == sum(file.stat().st_size for file in files)
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"


def test_conversion_succeeds_when_size_lookup_fails(spark, ratings_csv, monkeypatch):
    def raise_listing_error(*_):
        raise OSError("listing failed")

    monkeypatch.setattr(convert, "stored_size", raise_listing_error)
    result = convert.convert_csv(spark, ratings_csv)
    assert (result.n_records, result.ratio) == (5, None)


def test_conversion_refuses_to_overwrite_source(spark, ratings_csv, tmp_path):
    with pytest.raises(ValueError, match="would overwrite"):
        convert.convert_csv(spark, ratings_csv, str(tmp_path))
    assert (tmp_path / "ratings.csv").exists()


@pytest.mark.parametrize(
    ("source", "destination"),
    [
        ("a/r.csv", "a/r.parquet"),
        ("hdfs://host/v1.2/r/", "hdfs://host/v1.2/r.parquet"),
        ("r.csv/", "r.parquet"),
    ],
)
def test_default_destination(source, destination):
    assert convert.default_destination(source) == destination


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    tags = [(1, 2, ' "a", b\\ ', 3), (None, None, None, None), (2**62, -1, "😀", None)]
    write_csv(table(spark, "tags", tags), f"{tmp_path}/tags")
    assert_same_rows(read_csv(spark, f"{tmp_path}/tags", "tags"), tags)


def test_carriage_return_is_data_in_partitioned_csv_and_line_ending_in_external_csv(
    spark, tmp_path
):
    lines = ["userId,movieId,tag,timestamp", '1,2,"a\rb",5', "3,4,c\rd,6"]
    write_partitioned_csv(
        table(spark, "tag_lines", [("t.csv", *line) for line in enumerate(lines, 1)]),
        "tags",
        f"{tmp_path}/out",
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", "tags"),
        [(1, 2, "a\rb", 5), (3, 4, "c\rd", 6)],
    )
    (tmp_path / "outside.csv").write_text(RATINGS_CSV, newline="\r\n")
    assert_same_rows(read_csv(spark, f"{tmp_path}/outside.csv"), RATINGS)


def test_large_file_is_split_into_ordered_parts_with_headers(
    spark, tmp_path, tight_limits
):
    lines = ["movieId,imdbId,tmdbId", *(f"{n},0,0" for n in range(2400))]
    lines_df = table(
        spark, "link_lines", [("links.csv", n, line) for n, line in enumerate(lines, 1)]
    )
    write_partitioned_csv(lines_df.repartition(5), "links", f"{tmp_path}/out")
    parts = [
        file.read_text().splitlines()
        for file in sorted(tmp_path.glob("out/*/*/part-*"))
    ]
    assert [part[0] for part in parts] == [lines[0]] * 3
    assert [line for part in parts for line in part[1:]] == lines[1:]


def test_storage_report_counts_source_files_and_bytes(
    spark, awkward_folder, either_limits
):
    report = ingest.storage_report(spark, awkward_folder)
    sql = " UNION ALL ".join(
        f"SELECT '{dataset}', count(DISTINCT file_name), count(*) FILTER (line_no > 1 AND raw_line <> ''), "
        f"sum(strlen(raw_line) + 1) FROM {line_table}"
        for dataset, line_table in LINE_TABLES.items()
    )
    assert_same_rows(
        report.drop("parquet_bytes", "ratio"),
        connect_duckdb(awkward_folder).sql(sql).fetchall(),
    )
    assert all(
        row.ratio == row.csv_bytes / row.parquet_bytes for row in report.collect()
    )


def test_conversion_report_matches_source_record_and_byte_counts(spark, small_folder):
    sql = "SELECT count(*) FILTER (line_no > 1 AND raw_line <> ''), sum(strlen(raw_line) + 1) FROM rating_lines"
    assert [ingest.csv_to_parquet(spark, small_folder).first()[:2]] == connect_duckdb(
        small_folder
    ).sql(sql).fetchall()


def test_read_ratings_normalizes_csv_column_names_and_widens_types(spark, tmp_path):
    source_df = create_local_df(
        spark, [(1, 2, 3.5, 4)], "userId int, movieId int, rating float, timestamp int"
    )
    source_df.write.parquet(f"{tmp_path}/ratings")
    ratings = read_ratings(spark, f"{tmp_path}/ratings")
    assert ratings.dtypes == table(spark, "ratings", []).dtypes
    assert_same_rows(ratings, [(1, 2, 3.5, 4)])


def test_validation_writes_clean_and_quarantine_tables(spark, tmp_path):
    movies = table(spark, "movies", [(10, "A", None), (40, "B", None)])
    upkeep.validate_ratings(
        table(spark, "ratings", RATINGS), movies, f"{tmp_path}/clean", f"{tmp_path}/bad"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/clean"), [RATINGS[0], RATINGS[3]])
    quarantined = spark.read.parquet(f"{tmp_path}/bad").select("user_id", "verdict")
    assert_same_rows(
        quarantined, [(2, "missing_movie"), (3, "missing_rating"), (5, "unknown_movie")]
    )


def test_feed_merge_is_order_independent_and_atomic(spark, tmp_path, either_limits):
    path = str(tmp_path)
    initial_ratings = table(spark, "ratings", [(1, 1, 2.0, 10), (1, 2, 2.0, 10)])
    newer_feed = table(
        spark,
        "rating_feed",
        [(8, 1, 1, "delete", None, 30, None), (9, 1, 2, "rate", 1.0, 10, None)],
    )
    older_feed = table(
        spark,
        "rating_feed",
        [(3, 1, 1, "rate", 5.0, 20, None), (4, 2, 2, "rate", 4.0, 20, None)],
    )
    assert_same_rows(
        upkeep.merge_rating_feed(newer_feed, path, initial_ratings),
        [(1, 2, 1.0, 10, 9)],
    )

    failing_feed = older_feed.repartition(2).withColumn(
        "ts", F.when(F.rand() < 2, F.raise_error("lost")).otherwise(F.col("ts"))
    )
    with pytest.raises(PySparkException, match="lost"):
        upkeep.merge_rating_feed(failing_feed, path)
    assert upkeep.read_current_ratings(spark, path).count() == 1

    for feed in (older_feed, newer_feed):
        assert_same_rows(
            upkeep.merge_rating_feed(feed, path, initial_ratings),
            [(1, 2, 1.0, 10, 9), (2, 2, 4.0, 20, 4)],
        )


def test_merging_single_event_writes_one_row(spark, tmp_path):
    def read_row_counts():
        return {
            file: pq.read_metadata(file).num_rows
            for file in tmp_path.rglob("*.parquet")
        }

    initial_ratings = table(
        spark, "ratings", [(user, 1, 2.0, 10) for user in range(500)]
    )
    upkeep.merge_rating_feed(
        table(spark, "rating_feed", []), str(tmp_path), initial_ratings
    )
    counts_before = read_row_counts()
    feed = table(spark, "rating_feed", [(1, 7, 1, "delete", None, 20, None)])
    assert upkeep.merge_rating_feed(feed, str(tmp_path)).count() == 499
    assert (
        counts_before.items() <= read_row_counts().items()
        and sum(read_row_counts().values()) == 501
    )


def test_upsert_movies_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        "movieId,title,genres",
        "1,New,War",
        '2,"Open,War',
        '3,In"side,War',
        "4,Short",
        "4.5,Half,War",
        "5,Add,",
    ]
    lines_df = table(
        spark,
        "movie_lines",
        [("m.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    paths = (f"{tmp_path}/catalog", f"{tmp_path}/rejected")
    catalog = table(spark, "movies", [(1, "Old", "War")])

    merged = upkeep.upsert_movies(lines_df, *paths, catalog)
    assert_same_rows(
        merged, [(1, "New", "War", "updated"), (5, "Add", None, "inserted")]
    )
    replayed = upkeep.upsert_movies(lines_df, *paths, catalog)
    assert_same_rows(
        replayed, [(1, "New", "War", "unchanged"), (5, "Add", None, "unchanged")]
    )
    expected_errors = [
        (3, "broken_quoting"),
        (4, "broken_quoting"),
        (5, "wrong_field_count"),
        (6, "bad_movie_id"),
    ]
    quarantined = spark.read.parquet(paths[1]).select(
        "version", "file_name", "line_no", "fault"
    )
    assert_same_rows(
        quarantined,
        [(version, "m.csv", *error) for version in (0, 1) for error in expected_errors],
    )
