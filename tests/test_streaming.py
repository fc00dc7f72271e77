"""Test streaming jobs with restarts, replayed batches and late-arriving data."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from reelkin.operators.similarity.signatures import min_hash_arrays
from reelkin.sources.csv_files import read_ratings_csv_stream
from reelkin.sources.tables import read_table
from reelkin.streaming.ratings import RatingsIngest
from tests.support import assert_same_rows, find_overlapping_pairs, table


@pytest.fixture
def home(tmp_path):
    return f"{tmp_path}/job"


def make_rate_event(event_id, user_id, movie_id, rating=3.0, ts=100):
    return event_id, user_id, movie_id, "rate", rating, ts, None


def delete(event_id, user_id, movie_id, ts):
    return event_id, user_id, movie_id, "delete", None, ts, None


def crash_before_commit(job, *input_streams):
    """Fail a job after it writes a batch but before Spark commits it, so the batch is replayed on restart."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.run(*input_streams)


def test_ingest_processes_each_file_exactly_once_across_restarts(spark, tmp_path, home):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename, line in (("first one.csv", "1,2,3.0,4"), ("second+.csv", "x,5")):
        (input_dir / filename).write_text(f"userId,movieId,rating,timestamp\n{line}\n")
        ingested_df = RatingsIngest(spark, home).run(
            read_ratings_csv_stream(spark, str(input_dir), 1)
        )
    assert_same_rows(
        ingested_df,
        [("first one.csv", 1, 2, 3.0, 4), ("second+.csv", None, 5, None, None)],
    )


def reference_candidate_pairs(spark, sets):
    """Find overlapping pairs that match on any of five MinHash values by brute force, most similar first."""
    ratings_df = table(
        spark,
        "ratings",
        [(user, movie, 3.0, 0) for user in sets for movie in sets[user]],
    )
    signatures = dict(min_hash_arrays(ratings_df).collect())
    return [
        pair
        for pair in find_overlapping_pairs(sets)
        if np.equal(signatures[pair[0]], signatures[pair[1]]).any()
    ]
