"""Tests for the similarity join with skewed buckets, checked against brute force."""

from __future__ import annotations

import random

import pytest

from reelkin.operators.similarity import search, tiles
from reelkin.sources.tables import create_local_df
from tests.support import assert_same_rows, find_overlapping_pairs, session_settings


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_buckets_use_sketches_instead_of_replicating_full_sets(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        tiles,
        "compare_in_buckets",
        lambda *_: pytest.fail("whole sets were sent to their buckets"),
    )
    rng = random.Random(2)
    movie_sets = {
        user: {*range(30), *rng.sample(range(10**6), 1 if user < 90 else 25)}
        for user in range(150)
    }
    movie_sets_df = create_local_df(
        spark,
        [(user, sorted(movie_sets[user])) for user in movie_sets],
        "user_id bigint, movies array<bigint>",
    )
    with session_settings(
        spark,
        {
            "spark.reelkin.broadcastBytes": broadcast_bytes,
            "spark.reelkin.setsPerBlock": 50,
        },
    ):
        assert_same_rows(
            search.similarity_join(movie_sets_df, 0.5),
            [p for p in find_overlapping_pairs(movie_sets) if p[3] > 0.5],
        )
