from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelkin.jobs.split import split_ratings
from reelkin.operators.splits import SplitRatios, split_at_random, split_by_time
from reelkin.plans import splits
from reelkin.plans.shared import load_ratings
from reelkin.sources.schemas import RATING_COLUMNS
from tests.support import assert_same_rows, session_settings, table

# Maps a user's row count to the expected (train, val, test) sizes.
EXPECTED_SPLIT_SIZES = {
    1: (1, 0, 0),
    4: (4, 0, 0),
    5: (4, 1, 0),
    9: (8, 1, 0),
    10: (8, 1, 1),
    19: (16, 2, 1),
    500: (400, 50, 50),
}


def count_split_sizes(split_df):
    counts = Counter((row.user_id, row.split) for row in split_df.collect())
    return {
        user: tuple(counts[user, split] for split in ("train", "val", "test"))
        for user, _ in counts
    }


@pytest.mark.parametrize("split", [split_by_time, split_at_random])
def test_split_sizes_per_user(spark, split):
    ratings_df = table(
        spark,
        "ratings",
        [(n, movie, 3.0, movie) for n in EXPECTED_SPLIT_SIZES for movie in range(n)],
    )
    assert count_split_sizes(split(ratings_df, min_ratings=1)) == EXPECTED_SPLIT_SIZES


@pytest.mark.parametrize(
    ("ratios", "sizes"),
    [
        ((0.4, 0.2, 0.4), (12, 6, 12)),
        ((1 / 3, 1 / 3, 1 / 3), (10, 10, 10)),
        ((0.700001, 0.2, 0.099999), (22, 6, 2)),
        ((0, 1, 0), (0, 30, 0)),
    ],
)
def test_split_boundaries_are_exact_for_custom_ratios(spark, ratios, sizes):
    ratings_df = table(
        spark, "ratings", [(1, movie, 3.0, movie) for movie in range(30)]
    )
    assert count_split_sizes(split_by_time(ratings_df, SplitRatios(*ratios), 1)) == {
        1: sizes
    }


@pytest.mark.parametrize(
    "ratios",
    [
        SplitRatios(),
        SplitRatios(0, 0.5, 0.5),
        SplitRatios(0.7, 0.3, 0),
        SplitRatios(1, 0, 0),
    ],
)
def test_skew_handling_preserves_split_boundaries(spark, ratios):
    rng = random.Random(4)
    timestamps = [None, -(2**63), -1, 2**63 - 1, *range(0, 40 * 86_400, 43_200)]
    rows = [
        (user, rng.randrange(5), 3.0, rng.choice(timestamps))
        for user in [1] * 900 + [2] * 333 + [3] * 20
    ]
    ratings_df = table(spark, "ratings", rows)
    baseline_df = split_by_time(ratings_df, ratios, 10)
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 100}):
        assert_same_rows(split_by_time(ratings_df, ratios, 10), baseline_df)


@pytest.mark.parametrize(
    "ratios", [(0.8, 0.1, 0.2), (1.1, 0.0, -0.1), (0.8, 0.1, float("nan"))]
)
def test_invalid_ratios_are_rejected(ratios):
    with pytest.raises(ValueError, match="ratios"):
        SplitRatios(*ratios)


def test_random_split_depends_on_seed_but_not_partitioning_or_plan(
    spark, awkward_folder
):
    ratings_df = load_ratings(spark, awkward_folder)
    baseline_df = splits.split_random(spark, awkward_folder)
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 1000}):
        assert_same_rows(split_at_random(ratings_df.repartition(5)), baseline_df)
    assert split_at_random(ratings_df, seed=7).exceptAll(baseline_df).count() > 1000


def test_random_split_is_not_biased_by_timestamps_or_duplicates(spark):
    rows = [(1, movie, 3.0, movie) for movie in range(4000)] + [(1, 0, 5.0, 0)] * 1000
    split_df = split_at_random(table(spark, "ratings", rows))
    for predicate in ("ts >= 3000", "rating = 5"):
        assert 750 < split_df.filter(predicate).filter("split = 'train'").count() < 850


def test_stored_random_split_contains_each_active_user_rating_once(spark, small_folder):
    stored_df = splits.split_ratings_random(spark, small_folder)
    chronological_df = splits.split_chronological(spark, small_folder)
    assert_same_rows(stored_df.drop("split"), chronological_df.drop("split"))
    assert count_split_sizes(stored_df) == count_split_sizes(chronological_df)


def test_shuffle_rank_assigns_unique_positions_per_user(spark, awkward_folder):
    shuffled_df = splits.user_shuffle_rank(spark, awkward_folder)
    chronological_df = splits.user_position_fraction(spark, awkward_folder)
    for columns in (RATING_COLUMNS, ["user_id", "position"]):
        assert_same_rows(shuffled_df.select(columns), chronological_df.select(columns))


def test_split_job_overwrites_outputs_and_preserves_ratings_schema(
    spark, small_folder, tmp_path, caplog
):
    caplog.set_level("INFO", "reelkin")
    source_path = f"{small_folder}/ratings.parquet"
    split_ratings(spark, source_path, str(tmp_path), min_ratings=1, train_files=5)
    stored_df = split_ratings(
        spark, source_path, str(tmp_path), by_time=True, train_files=3
    )
    assert len(list(tmp_path.glob("train/*.parquet"))) == 3
    assert spark.read.parquet(f"{tmp_path}/val").columns == RATING_COLUMNS
    assert stored_df.groupBy("user_id").count().agg(F.min("count")).first()[0] >= 500
    assert "Split test holds" in caplog.text
