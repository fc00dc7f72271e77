"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from itertools import combinations

import duckdb

from reelkin.sources.schemas import TABLE_SCHEMAS
from reelkin.sources.tables import create_local_df


def table(spark, name, rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


@contextmanager
def session_settings(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    return repr(
        [f"{value + 1e-11:.6f}" if isinstance(value, float) else value for value in row]
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def count_scanned_rows(df):
    """Run a shuffle-free query over a single stored table and return the number of rows its scan decoded."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def capture_stage_metrics(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    stages += [attempt for attempt in attempts if attempt.numCompleteTasks()]


def load_user_movie_sets(folder, min_ratings):
    rows = connect_duckdb(folder).sql(
        "SELECT user_id, list_distinct(list(movie_id)) FROM ratings WHERE user_id IS NOT NULL "
        f"GROUP BY user_id HAVING count(*) >= {min_ratings}"
    )
    return {user: set(movies) for user, movies in rows.fetchall()}


def find_overlapping_pairs(movie_sets):
    """Brute-force (user_1, user_2, common_count, jaccard) for all user pairs sharing a movie, most similar first."""
    pairs = []
    for user_1, user_2 in combinations(sorted(movie_sets), 2):
        if common_count := len(movie_sets[user_1] & movie_sets[user_2]):
            pairs.append(
                (
                    user_1,
                    user_2,
                    common_count,
                    common_count
                    / (
                        len(movie_sets[user_1]) + len(movie_sets[user_2]) - common_count
                    ),
                )
            )
    return sorted(pairs, key=lambda pair: (-pair[3], -pair[2], pair[:2]))
