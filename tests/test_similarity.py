"""Test each similarity search strategy against a brute-force reference."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import MinHashLSH
from pyspark.sql import functions as F

from reelkin.jobs import twins as twin_jobs
from reelkin.operators.components import connected_components
from reelkin.operators.similarity import neighbors, search, signatures, tiles
from reelkin.operators.similarity.overlaps import compute_intersection_sizes
from reelkin.operators.similarity.sets import (
    as_ml_vectors,
    to_search_schema,
    sparse_vectors,
)
from reelkin.operators.similarity.signatures import (
    BandingScheme,
    CoveringScheme,
    min_hash_arrays,
    compute_signatures,
)
from reelkin.operators.similarity.twins import TwinGraph
from reelkin.plans import twins
from reelkin.plans.pairs import PAIR_METRICS_CTES
from reelkin.plans.shared import load_ratings
from reelkin.settings import Limits
from reelkin.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    find_overlapping_pairs,
    session_settings,
    load_user_movie_sets,
    table,
)


def make_movie_sets_df(spark, sets):
    return create_local_df(
        spark,
        [(user, sorted(sets[user])) for user in sets],
        "user_id bigint, movies array<bigint>",
    )


def make_ratings_df(spark, sets):
    return table(
        spark,
        "ratings",
        [(user, movie, 3.0, 0) for user in sets for movie in sets[user]],
    )


def signed(spark, sets, scheme):
    return compute_signatures(
        make_movie_sets_df(spark, dict(enumerate(sets))).toDF("id", "elements"), scheme
    )


def collect_lsh_keys(spark, sets, scheme):
    return [set(row["keys"]) for row in sorted(signed(spark, sets, scheme).collect())]


def reference_top_neighbors(sets, n):
    """Return each set's top ``n`` neighbors by brute force, as (id, rank, neighbor, common_count, jaccard)."""
    candidates_by_id = defaultdict(list)
    for left_id, right_id, common_count, jaccard in find_overlapping_pairs(sets):
        candidates_by_id[left_id].append((-jaccard, -common_count, right_id))
        candidates_by_id[right_id].append((-jaccard, -common_count, left_id))
    return [
        (set_id, rank, neighbor_id, -common_count, -jaccard)
        for set_id, candidates in candidates_by_id.items()
        for rank, (jaccard, common_count, neighbor_id) in enumerate(
            sorted(candidates)[:n], 1
        )
    ]


def filter_pairs_sharing_band(spark, sets, pairs, bands):
    """Return the pairs whose MinHash signatures match in at least one full band."""
    signature_rows = min_hash_arrays(
        make_ratings_df(spark, sets), bands.width * bands.count, bands.seed
    ).collect()
    user_bands = {
        user: np.reshape(signature, (bands.count, bands.width))
        for user, signature in signature_rows
    }
    return [
        pair
        for pair in pairs
        if (user_bands[pair[0]] == user_bands[pair[1]]).all(axis=1).any()
    ]


def make_set_clusters(rng, n_clusters, size, change_counts):
    """Generate clusters of similar sets by dropping or replacing a few elements of each cluster's base set."""
    sets = []
    for _ in range(n_clusters):
        base = rng.sample(range(10**6), size)
        sets += [
            {*base[n_changes:], *rng.sample(range(10**6), rng.randint(0, n_changes))}
            for n_changes in change_counts
        ]
    return sets


@pytest.fixture(scope="module")
def population():
    """Return sample sets and their overlapping pairs.

    Includes many unrelated sets, small clusters of similar sets, one large cluster of
    near-duplicates, exact duplicates and empty sets.
    """
    rng = random.Random(5)
    generated_sets = (
        make_set_clusters(rng, 2000, 20, [0])
        + make_set_clusters(rng, 30, 40, [0, 1, 2, 9])
        + [set(), set()]
    )
    generated_sets += make_set_clusters(rng, 1, 30, [0] * 4) + [
        {*range(20), 100 + n} for n in range(160)
    ]
    rng.shuffle(generated_sets)
    sets = dict(enumerate(generated_sets, -100))
    return sets, find_overlapping_pairs(sets)


@pytest.fixture
def keys_only(spark, monkeypatch):
    """Use small tiles, and fail if a search compares sets that share no LSH key."""
    monkeypatch.setattr(
        tiles.SizeSortedBlocks,
        "compare",
        lambda *_: pytest.fail("all sets of like size were compared"),
    )
    with session_settings(spark, {"spark.reelkin.setsPerBlock": 50}):
        yield


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(-5, 300), max_size=12), min_size=2, max_size=120),
    st.data(),
)
def test_intersection_sizes_match_python_sets(sets, data):
    sets = sets + [{element, 400} for element in range(80)] * data.draw(
        st.integers(0, 1)
    )
    left, right = sets[::2], sets[1::2]
    columns = [
        pa.chunked_array([[list(elements) for elements in side]], pa.list_(pa.int64()))
        for side in (left, right)
    ]
    assert compute_intersection_sizes(*columns).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@pytest.mark.parametrize(
    ("threshold", "depth"), [(0.5, 1), (0.7, 3), (0.7, 6), (0.9, 2)]
)
def test_covering_scheme_has_no_false_negatives_at_threshold(spark, threshold, depth):
    rng = random.Random(depth)
    sets = []
    for union_size in [10, 20, 30, 50, 100, 370] * 20:
        union = rng.sample(range(-(10**9), 10**9), union_size)
        common_count = int(union_size * threshold + 0.5)
        split_index = rng.randint(common_count, union_size)
        sets += [
            set(union[:split_index]),
            set(union[:common_count] + union[split_index:]),
        ]
    keys = collect_lsh_keys(spark, sets, CoveringScheme(threshold, depth))
    assert all(
        left_keys & right_keys for left_keys, right_keys in zip(keys[::2], keys[1::2])
    )


def test_band_collision_rate_matches_theoretical_probability(spark):
    left_keys, right_keys = collect_lsh_keys(
        spark, [range(80), range(20, 100)], BandingScheme(2, 2000)
    )
    assert len(left_keys & right_keys) / 2000 == pytest.approx(0.6**2, abs=0.04)


@pytest.mark.parametrize("floor", [0.05, 0.3, 0.63, 0.9, 0.99])
@pytest.mark.parametrize("budget", [768, 16_000])
def test_planned_bands_meet_recall_of_five_hash_tables_above_floor(floor, budget):
    bands = BandingScheme.plan(floor, (1 - floor) ** 5, budget=budget)
    similarity = np.linspace(floor, 1, 200)
    bits = 64 * bands.sketch_words
    mismatch_prob = (1 - similarity) / 2
    rejected_distances = range(int(bits * bands.differing_share) + 1, bits + 1)
    sketch_miss_prob = sum(
        float(math.comb(bits, n)) * mismatch_prob**n * (1 - mismatch_prob) ** (bits - n)
        for n in rejected_distances
    )
    assert (
        (1 - similarity**bands.width) ** bands.count + sketch_miss_prob
        <= (1 - similarity) ** 5
    ).all()


def test_sketch_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(spark):
    bands = BandingScheme.plan(0.5, 0.01)
    shifts = [20] * 100 + [40] * 100
    starts = [
        1000 * pair_id + offset
        for pair_id, shift in enumerate(shifts)
        for offset in (0, shift)
    ]
    signatures_df = signed(spark, [range(start, start + 60) for start in starts], bands)
    sketches_df = signatures_df.groupBy(F.expr("id div 2").alias("pair")).agg(
        F.collect_list("sketch").alias("both")
    )
    candidate_ids = [
        row.pair
        for row in sketches_df.filter(
            bands.may_be_similar(F.col("both")[0], F.col("both")[1])
        ).collect()
    ]
    assert set(range(100)) <= set(candidate_ids) and len(candidate_ids) < 105


@pytest.mark.parametrize("hash_tables", [5, None])
def test_lsh_top_pairs_match_brute_force(spark, population, keys_only, hash_tables):
    sets, pairs = population
    top_pairs_df = search.find_top_pairs(
        make_movie_sets_df(spark, sets), 40, hash_tables
    )
    assert_same_rows(
        top_pairs_df, [(rank, *pair) for rank, pair in enumerate(pairs[:40], 1)]
    )


def test_exact_threshold_search_handles_oversized_lsh_bucket(
    spark, population, keys_only
):
    sets, pairs = population
    with mock.patch.object(
        tiles, "compare_in_buckets", wraps=tiles.compare_in_buckets
    ) as compare_spy:
        actual_df = search.find_pairs_above_threshold(
            make_movie_sets_df(spark, sets), 0.85
        )
    assert compare_spy.called
    assert_same_rows(actual_df, [pair for pair in pairs if pair[3] >= 0.85])


def test_lsh_similarity_join_has_high_recall_and_no_false_positives(
    spark, population, keys_only
):
    sets, pairs = population
    actual = search.similarity_join(make_movie_sets_df(spark, sets), 0.5).collect()
    expected = {p for p in pairs if p[3] > 0.5}
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_exact_search_prunes_by_size_without_false_negatives(spark):
    sets = {size: set(range(size)) for size in range(1, 200)} | {
        -i: set(range(70)) for i in range(30)
    }
    with session_settings(spark, {"spark.reelkin.setsPerBlock": 10}):
        blocks = tiles.SizeSortedBlocks(
            to_search_schema(make_movie_sets_df(spark, sets)), 0.7
        )
        assert_same_rows(
            blocks.compare(tiles.make_threshold_reducer(0.7)),
            [p for p in find_overlapping_pairs(sets) if p[3] >= 0.7],
        )
        assert (
            blocks.compare(tiles.make_threshold_reducer(0)).count()
            <= blocks.n_pairs
            < 0.4 * math.comb(len(sets), 2)
        )


def test_join_false_negatives_are_independent_of_limits_and_other_users(
    spark, monkeypatch
):
    rng = random.Random(8)
    generated_sets = make_set_clusters(rng, 1, 30, [9] * 60) + make_set_clusters(
        rng, 60, 30, [0, 9]
    )
    sets = dict(enumerate(generated_sets))
    bands = BandingScheme(8, 16, differing_share=0.12)
    baseline_pairs = search.similarity_join(
        make_movie_sets_df(spark, sets), 0.5, bands
    ).collect()
    candidates = filter_pairs_sharing_band(
        spark,
        sets,
        [pair for pair in find_overlapping_pairs(sets) if pair[3] > 0.5],
        bands,
    )
    assert baseline_pairs and set(baseline_pairs) < set(candidates)

    limits = replace(Limits.of(spark), sets_per_block=7, cores=3)
    monkeypatch.setattr(Limits, "of", lambda _: limits)
    extra_sets = dict(
        enumerate(
            make_set_clusters(rng, 2100, 20, [0])
            + [elements | {-1} for elements in generated_sets],
            1000,
        )
    )
    combined_pairs_df = search.similarity_join(
        make_movie_sets_df(spark, sets | extra_sets), 0.5, bands
    )
    assert_same_rows(combined_pairs_df.filter("user_2 < 1000"), baseline_pairs)


def test_similarity_join_matches_candidates_from_published_signatures(
    spark, population, keys_only
):
    (sets, pairs), bands = population, BandingScheme(3, 4)
    expected = filter_pairs_sharing_band(spark, sets, pairs, bands)
    assert 0 < len(expected) < len(pairs)
    assert_same_rows(
        search.similarity_join(make_movie_sets_df(spark, sets), 1.0, bands), expected
    )


def test_incremental_search_returns_only_pairs_with_new_set(
    spark, population, keys_only
):
    (sets, pairs), bands = population, BandingScheme(3, 4)
    sets_df = to_search_schema(make_movie_sets_df(spark, sets))
    signatures_df = compute_signatures(sets_df, bands).withColumn(
        "is_new", F.col("id") % 3 == 0
    )
    expected = [
        pair
        for pair in filter_pairs_sharing_band(spark, sets, pairs, bands)
        if pair[0] % 3 == 0 or pair[1] % 3 == 0
    ]
    assert_same_rows(
        search.find_pairs_by_shared_key(signatures_df, sets_df, bands, 0.0), expected
    )


def test_distance_threshold_is_exclusive(spark):
    sets_df = make_movie_sets_df(
        spark, {1: set(range(7)), 2: set(range(10)), 3: set(range(8))}
    )
    assert_same_rows(
        search.similarity_join(sets_df, 0.3), [(1, 3, 7, 7 / 8), (2, 3, 8, 0.8)]
    )


def test_handles_many_users_with_identical_movie_sets(spark, either_limits):
    sets = {
        user: {1, 2, 3, 4} if user % 3 == 0 else {10 * user, 1}
        for user in range(1, 150)
    } | {0: {1, 2, 3, 4, 5}}
    pairs = find_overlapping_pairs(sets)
    sets_df = make_movie_sets_df(spark, sets)
    assert_same_rows(
        search.similarity_join(sets_df, 0.5), [pair for pair in pairs if pair[3] > 0.5]
    )
    assert_same_rows(search.find_top_pairs(sets_df, 10, None).drop("rank"), pairs[:10])
    expected_segments = [
        (user, 0, 50, 49) if user % 3 == 0 else (user, user, 1, 0) for user in sets
    ]
    assert_same_rows(TwinGraph(sets_df).segments(), expected_segments)


def test_long_chain_forms_single_connected_component(spark):
    edges = [(node, node + 1) for node in range(100)] + [
        (500, leaf) for leaf in range(501, 520)
    ]
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "node bigint, other bigint")
        ).collect()
    )
    assert all(labels[src] == labels[dst] for src, dst in edges)
    assert sorted(Counter(labels.values()).values()) == [20, 101]


def test_similar_movies_sums_overlaps_across_shards(spark):
    rng = random.Random(2)
    users_by_movie = {
        movie: set(rng.sample(range(600), rng.choice([3, 25, 60, 500])))
        for movie in range(30)
    }
    ratings_df = make_ratings_df(spark, users_by_movie).toDF(
        "movie_id", "user_id", "rating", "ts"
    )
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 40}):
        actual = neighbors.similar_movies(ratings_df, n=3).collect()
    assert_same_rows(
        actual,
        reference_top_neighbors(
            {
                movie: users
                for movie, users in users_by_movie.items()
                if len(users) >= 20
            },
            3,
        ),
    )


def test_nearest_users_match_brute_force_with_many_users(spark):
    rng = random.Random(8)
    sets = {
        user: set(rng.sample(range(90), rng.randint(20, 40))) for user in range(1100)
    }
    sets |= {2000: set(), 2001: {500}, 2**40: sets[0]}
    assert_same_rows(
        neighbors.nearest_users(make_movie_sets_df(spark, sets)),
        reference_top_neighbors(sets, 10),
    )


def test_nearest_users_meet_quality_target_with_small_groups(spark, keys_only):
    rng = random.Random(6)
    generated_sets = (
        make_set_clusters(rng, 300, 30, [0, 1, 2, 3, 5, 8])
        + make_set_clusters(rng, 1, 30, [0] * 900)
        + [set()]
    )
    sets = dict(enumerate(generated_sets))
    actual = neighbors.nearest_users(
        make_movie_sets_df(spark, sets), 3, group_size=100
    ).collect()
    exact = reference_top_neighbors(sets, 3)
    assert all(
        common_count == len(sets[user] & sets[neighbor])
        for user, _, neighbor, common_count, _ in actual
    )
    assert Counter(row.jaccard for row in actual if row.user_id >= 1800) == {
        1.0: 3 * 900
    }
    shortfall = Counter()
    for rows, weight in ((exact, 0.9), (actual, -1)):
        for user, *_, jaccard in rows:
            shortfall[user] += weight * jaccard
    assert len(actual) == len({row[:2] for row in actual}) and len(
        +shortfall
    ) <= 0.01 * len(sets)


def test_exact_and_approximate_nearest_users_are_independent_of_limits(spark):
    rng = random.Random(7)
    sets = {user: set(rng.sample(range(40_000), 100)) for user in range(140)}
    sets_df = make_movie_sets_df(spark, sets)
    exact = reference_top_neighbors(sets, 3)
    approximate = neighbors.nearest_users(
        sets_df, 3, lineups=2, group_size=30
    ).collect()
    with session_settings(
        spark, {"spark.reelkin.setsPerBlock": 10, "spark.reelkin.rowsPerTask": 100}
    ):
        assert_same_rows(neighbors.nearest_users(sets_df, 3, lineups=None), exact)
        assert_same_rows(
            neighbors.nearest_users(sets_df, 3, lineups=2, group_size=30), approximate
        )
    assert set(approximate) != set(exact)


def test_vectors_are_mllib_compatible_and_distances_match(spark):
    sets = {1: {0, 2, 4, 6}, 2: {0, 2, 4, 9}, 3: {2, 9}}
    vectors_df = as_ml_vectors(sparse_vectors(make_ratings_df(spark, sets)))
    model = MinHashLSH(
        inputCol="features", outputCol="hashes", numHashTables=50, seed=1
    ).fit(vectors_df)
    joined_df = model.approxSimilarityJoin(vectors_df, vectors_df, 1.0).filter(
        "datasetA.user_id < datasetB.user_id"
    )
    expected_df = joined_df.select(
        "datasetA.user_id", "datasetB.user_id", 1 - F.col("distCol")
    )
    actual_df = search.similarity_join(
        vectors_df.select("user_id", "movies"),
        1.0,
        search.choose_join_bands(1.0, hash_tables=50),
    )
    assert_same_rows(actual_df.drop("common_count"), expected_df)


def test_minhash_match_rate_tracks_jaccard_similarity(spark, medium_folder):
    sets = load_user_movie_sets(medium_folder, 1)
    user_signatures = defaultdict(list)
    for user, _, value in sorted(
        twins.minhash_signatures(spark, medium_folder).collect()
    ):
        user_signatures[user].append(value)
    assert {user: len(values) for user, values in user_signatures.items()} == {
        user: 5 for user in sets if sets[user]
    }
    match_rates = [
        (jaccard, np.equal(user_signatures[a], user_signatures[b]).mean())
        for a, b, _, jaccard in find_overlapping_pairs(sets)
    ]
    assert all(rate == 1 for jaccard, rate in match_rates if jaccard == 1)
    assert np.mean([rate > 0 for jaccard, rate in match_rates if jaccard >= 0.8]) >= 0.9
    assert np.mean([rate for jaccard, rate in match_rates if jaccard < 0.1]) < 0.3


def test_approximate_searches_meet_recall_targets_on_sample_tables(
    spark, medium_folder, keys_only
):
    regular_pairs, heavy_rater_pairs = (
        find_overlapping_pairs(load_user_movie_sets(medium_folder, min_ratings))
        for min_ratings in (20, 2500)
    )
    twin_pairs = set(twins.twin_pairs_top(spark, medium_folder).collect())
    assert twin_pairs == set(
        filter_pairs_sharing_band(
            spark,
            load_user_movie_sets(medium_folder, 2500),
            heavy_rater_pairs,
            BandingScheme(1, 5),
        )[:100]
    )
    assert {pair for pair in heavy_rater_pairs if pair[3] >= 0.8} <= twin_pairs and len(
        twin_pairs & set(heavy_rater_pairs[:100])
    ) >= 50
    joined_pairs = set(twins.lsh_similarity_join(spark, medium_folder).collect())
    top_pairs = set(
        twins.top_similar_pairs(spark, medium_folder).drop("rank").collect()
    )
    similar_pairs = {pair for pair in regular_pairs if pair[3] > 0.5}
    assert joined_pairs <= similar_pairs and len(joined_pairs) >= 0.9 * len(
        similar_pairs
    )
    assert (
        len(top_pairs) == 100
        and top_pairs <= set(regular_pairs)
        and len(top_pairs & set(regular_pairs[:100])) >= 90
    )


def test_twins_and_candidate_counts_match_stored_signatures(spark, medium_folder):
    sets = load_user_movie_sets(medium_folder, 2500)
    user_signatures = dict(
        min_hash_arrays(load_ratings(spark, medium_folder)).collect()
    )
    candidates = filter_pairs_sharing_band(
        spark, sets, find_overlapping_pairs(sets), BandingScheme(1, 5)
    )
    expected = []
    for user in sets:
        user_twins = [
            (a + b - user, common_count, jaccard)
            for a, b, common_count, jaccard in candidates[:100]
            if user in (a, b)
        ]
        twin_arrays = [[twin[field] for twin in user_twins] for field in range(3)]
        expected.append(
            (
                user,
                user_signatures[user],
                sum(user in pair[:2] for pair in candidates),
                *twin_arrays,
            )
        )
    assert_same_rows(twins.twin_search_from_signatures(spark, medium_folder), expected)


def test_search_does_not_recompute_stored_signatures(spark, tmp_path, monkeypatch):
    make_ratings_df(
        spark, {1: {1, 2}, 2: {1, 2}, 3: {2, 3}, 4: {9}, 5: {1}}
    ).write.parquet(f"{tmp_path}/ratings")
    signature_rows = [(1, [7, 8]), (2, [8, 7]), (3, [7, 7]), (4, [7, 8]), (6, [7, 8])]
    create_local_df(
        spark, signature_rows, "user_id bigint, signature array<bigint>"
    ).write.parquet(f"{tmp_path}/signatures")
    monkeypatch.setattr(signatures, "_smallest_hashes", None)
    paths = (f"{tmp_path}/{name}" for name in ("signatures", "ratings", "pairs"))
    per_user_df = twin_jobs.find_twins_by_signatures(
        spark, *paths, min_ratings=1
    ).per_user()
    expected = [(1, 2, [3]), (2, 1, [3]), (3, 3, [1, 2]), (4, 2, [])]
    assert_same_rows(per_user_df.select("user_id", "n_candidates", "twins"), expected)
    assert twin_jobs.read_twins(spark, f"{tmp_path}/pairs").collect() == [
        (1, 3, 1, 1 / 3),
        (2, 3, 1, 1 / 3),
    ]


def test_recall_report_matches_signature_collisions(spark, medium_folder):
    sets = load_user_movie_sets(medium_folder, 2500)
    user_signatures = dict(
        min_hash_arrays(load_ratings(spark, medium_folder), 64).collect()
    )
    all_pairs = list(combinations(sorted(sets), 2))
    true_pairs = find_overlapping_pairs(sets)[:100]
    expected = []
    for n_hashes in (5, 32, 64):
        candidates = {
            (a, b)
            for a, b in all_pairs
            if np.equal(user_signatures[a], user_signatures[b])[:n_hashes].any()
        }
        true_positives = sum(pair[:2] in candidates for pair in true_pairs)
        theoretical_recall = float(
            np.mean([1 - (1 - pair[3]) ** n_hashes for pair in true_pairs])
        )
        expected.append(
            (
                n_hashes,
                100,
                len(candidates),
                true_positives,
                true_positives / 100,
                theoretical_recall,
            )
        )
        assert true_positives / 100 == pytest.approx(
            theoretical_recall, abs=0.5 if n_hashes == 5 else 0.2
        )
    assert_same_rows(twins.lsh_recall_report(spark, medium_folder), expected)


def build_pair_metrics_sql(rows):
    """Build a WITH clause defining ``listed`` (the input pairs) and their ``shared`` and ``measured`` CTEs."""
    values_sql = ", ".join(
        f"('{row.pair_type}', {row.user_1}, {row.user_2})" for row in rows
    )
    return f"""
        WITH listed(pair_type, user_1, user_2) AS (VALUES {values_sql}),
        pairs AS (SELECT DISTINCT user_1, user_2 FROM listed), {PAIR_METRICS_CTES}
    """


COHORT_MEAN_SQL = (
    "avg(pearson) OVER (PARTITION BY pair_type) FROM listed NATURAL JOIN measured"
)


def test_twin_and_random_pair_correlations_match_duckdb(spark, awkward_folder):
    result = twins.twin_vs_random_correlation(spark, awkward_folder).collect()
    db = connect_duckdb(awkward_folder)
    sql = (
        f"{build_pair_metrics_sql(result)} SELECT listed.*, pearson, {COHORT_MEAN_SQL}"
    )
    assert_same_rows(result, db.sql(sql).fetchall())
    sets = load_user_movie_sets(awkward_folder, 2500)
    n_twins = len(
        filter_pairs_sharing_band(
            spark, sets, find_overlapping_pairs(sets), BandingScheme(1, 5)
        )
    )
    assert Counter(row.pair_type for row in result) == {
        "top_100_pairs": n_twins,
        "random_100_pairs": 100,
    }
    cohort_means_sql = f"SELECT pair_type, count(*), count(pearson), avg(pearson) FROM ({sql}) GROUP BY pair_type"
    assert_same_rows(
        twins.cohort_comparison(spark, awkward_folder),
        db.sql(cohort_means_sql).fetchall(),
    )

    twin_ctes = build_pair_metrics_sql(
        row for row in result if row.pair_type == "top_100_pairs"
    )
    expected_co_ratings = db.sql(
        f"{twin_ctes} SELECT * FROM shared WHERE rating_1 IS NOT NULL AND rating_2 IS NOT NULL"
    )
    assert_same_rows(
        twins.co_ratings(spark, awkward_folder), expected_co_ratings.fetchall()
    )


def test_heavy_control_pairs_are_sampled_from_heavy_raters(spark, medium_folder):
    result = twins.twin_vs_heavy_random_correlation(spark, medium_folder).collect()
    sql = f"{build_pair_metrics_sql(result)} SELECT listed.*, n_shared, pearson, {COHORT_MEAN_SQL}"
    assert_same_rows(result, connect_duckdb(medium_folder).sql(sql).fetchall())
    assert {user for row in result for user in row[1:3]} <= load_user_movie_sets(
        medium_folder, 2500
    ).keys()
    assert (
        len({row[1:3] for row in result if row.pair_type == "random_heavy_pairs"})
        == 100
    )
