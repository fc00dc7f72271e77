"""Jaccard similarity search over users' movie sets. Reported intersection sizes and similarities are always exact.

Sets are bucketed by locality-sensitive hash (LSH) keys and compared only within a bucket: small buckets by enumerating
pairs, large buckets in tiles. Buckets are never truncated, and both strategies return the same rows. Only the caller
decides whether a search is approximate; results never depend on the user count, the cluster or the session limits.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import jaccard, intersection_size
from reelkin.operators.similarity import candidates, tiles
from reelkin.operators.similarity.sets import (
    DuplicateSetGroups,
    limit_duplicate_sets,
    to_search_schema,
)
from reelkin.operators.similarity.signatures import (
    HASH_BUDGET,
    BandingScheme,
    CoveringScheme,
    compute_signatures,
)
from reelkin.operators.skew import fits_broadcast, skew_join, disable_broadcast
from reelkin.operators.top import top_overall
from reelkin.settings import HASH_TABLES, SEED, TOP_N, Limits
from reelkin.sources.scratch import materialize

PAIR_SCHEMA = "user_1 bigint, user_2 bigint, common_count bigint, jaccard double"

FALSE_NEGATIVE_RATE = 0.01

# Upper bound on the similarity threshold used to plan an LSH scheme.
_MAX_THRESHOLD = 0.99
# Below this similarity, banding yields so many false positives in a top-k search that single hashes are cheaper.
_MIN_BANDING_SIMILARITY = 0.6
_PROBE_BAND_WIDTHS = (2, 4, 8, 16)
_NUM_PROBE_BANDS = 8

_COST_SAMPLE_SIZE = 256
# Approximate cost of enumerating and scoring one pair, relative to comparing one pair in a tile.
_ENUMERATED_PAIR_COST = 30


def similarity_order(*tie_breakers: str) -> list[Column | str]:
    return [-F.col("jaccard"), -F.col("common_count"), *tie_breakers]


def rank_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs with their ``rank``, ordered by similarity, then shared movies, then lowest ids."""
    return top_overall(pairs, similarity_order("user_1", "user_2"), k)


def find_pairs_by_shared_key(
    signatures: DataFrame,
    sets: DataFrame,
    scheme: BandingScheme | CoveringScheme,
    threshold: float,
    limit: int | None = None,
) -> DataFrame:
    """Return the overlapping pairs of ``sets`` that share an LSH key and have a similarity of at least ``threshold``.

    ``signatures`` is the materialized output of ``compute_signatures``. If it has an ``is_new`` column, only pairs with
    at least one new set are returned. With ``limit``, pairs that cannot rank in the top ``limit`` may be pruned.
    Without it, a banding scheme also filters out pairs whose sketches differ in too many bits.
    """
    is_new = F.col("is_new") if "is_new" in signatures.columns else F.lit(True)
    bucketed = (
        signatures.withColumn("is_new", is_new)
        .withColumn("bucket", F.explode("keys"))
        .drop("keys")
    )
    counts = F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias(
        "n_old"
    )
    n_members = F.col("n_new") + F.col("n_old")
    buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(*counts)
        .filter((F.col("n_new") > 0) & (n_members > 1))
    )

    # New sets are assigned to the first blocks of a bucket, and existing sets are compared only with those blocks.
    block_size = Limits.of(sets.sparkSession).sets_per_block
    is_small_bucket = n_members <= scheme.largest_listed_bucket
    new_blocks, old_blocks = (
        F.ceil(F.col(name) / block_size) for name in ("n_new", "n_old")
    )
    new_block_idx, old_block_idx = (
        F.pmod(F.xxhash64("id"), n_blocks) for n_blocks in (new_blocks, old_blocks)
    )
    block = F.when(F.col("is_new"), new_block_idx).otherwise(new_blocks + old_block_idx)
    assignment = tiles.BlockAssignment(
        block,
        F.lit(0),
        new_blocks - 1 + F.when(F.col("is_new"), old_blocks).otherwise(0),
    )
    tiles_per_bucket = F.when(
        ~is_small_bucket, new_blocks * ((new_blocks + 1) / 2 + old_blocks)
    )
    n_buckets, n_tiles = buckets.agg(
        F.count("*"), F.ceil(F.sum(tiles_per_bucket))
    ).first()

    sketch_scheme = scheme if isinstance(scheme, BandingScheme) and not limit else None
    if sketch_scheme and not fits_broadcast(buckets, n_buckets):
        # Most buckets hold a single set, so drop those before joining the sketches.
        member_ids = materialize(
            skew_join(
                bucketed.drop("size", "sketch"), buckets, "bucket", table_rows=n_buckets
            )
        )
        members = member_ids.join(
            disable_broadcast(signatures.select("id", "size", "sketch")), "id"
        )
    else:
        members = skew_join(bucketed, buckets, "bucket", table_rows=n_buckets)
    enumerated_pairs = _enumerate_candidate_pairs(
        members.filter(is_small_bucket), threshold, sketch_scheme
    )
    if n_tiles and sketch_scheme and sketch_scheme.turns_strangers_away:
        sketch_matches = candidates.find_bucket_candidates(
            members.filter(~is_small_bucket),
            assignment,
            n_tiles,
            sketch_scheme,
            threshold,
        )
        return _filter_by_threshold(
            candidates.compute_jaccard(
                enumerated_pairs.union(sketch_matches).distinct(), sets
            ),
            threshold,
        )

    scored_pairs = _compute_pair_similarity(enumerated_pairs.distinct(), sets)
    if n_tiles:
        large_bucket_sets = (
            members.filter(~is_small_bucket)
            .drop("size", "sketch")
            .join(disable_broadcast(sets), "id")
        )
        tiled_pairs = tiles.compare_in_buckets(
            large_bucket_sets,
            assignment,
            n_tiles,
            tiles.make_threshold_reducer(threshold, limit),
        )
        scored_pairs = scored_pairs.union(
            _filter_by_sketch(tiled_pairs, signatures, sketch_scheme)
            if sketch_scheme
            else tiled_pairs
        ).distinct()
    return _filter_by_threshold(scored_pairs, threshold)


def _filter_by_threshold(pairs: DataFrame, threshold: float) -> DataFrame:
    return _to_user_pairs(
        pairs.filter((F.col("common_count") > 0) & (F.col("jaccard") >= threshold))
    )


def _select_with_suffix(df: DataFrame, side: int, *columns: str) -> DataFrame:
    return df.select([F.col(name).alias(f"{name}_{side}") for name in columns])


def _to_user_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("user_1", "user_2", "common_count", "jaccard")


def _enumerate_candidate_pairs(
    bucketed: DataFrame, threshold: float, sketch_scheme: BandingScheme | None
) -> DataFrame:
    columns = ["id", "size", "is_new", *(["sketch"] if sketch_scheme else [])]
    left, right = (
        F.inline("members").alias(*(f"{name}_{side}" for name in columns))
        for side in (1, 2)
    )
    buckets = (
        bucketed.repartition("bucket")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct(*columns)).alias("members"))
    )
    pairs = (
        buckets.select("members", left)
        .select("*", right)
        .filter(F.col("id_1") < F.col("id_2"))
    )
    pairs = pairs.filter(F.col("is_new_1") | F.col("is_new_2"))
    pairs = pairs.filter(
        F.least("size_1", "size_2") / F.greatest("size_1", "size_2") >= threshold
    )
    if sketch_scheme:
        pairs = pairs.filter(
            sketch_scheme.may_be_similar(F.col("sketch_1"), F.col("sketch_2"))
        )
    return pairs.select("id_1", "id_2")


def _filter_by_sketch(
    pairs: DataFrame, signatures: DataFrame, bands: BandingScheme
) -> DataFrame:
    with_sketches = pairs.distinct()
    for side in (1, 2):
        with_sketches = with_sketches.join(
            disable_broadcast(_select_with_suffix(signatures, side, "id", "sketch")),
            f"id_{side}",
        )
    return with_sketches.filter(
        bands.may_be_similar(F.col("sketch_1"), F.col("sketch_2"))
    ).select(pairs.columns)


def _compute_pair_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in (1, 2):
        pairs = pairs.join(
            disable_broadcast(
                _select_with_suffix(sets, side, "id", "size", "elements")
            ),
            f"id_{side}",
        )
    with_counts = pairs.withColumn(
        "common_count", intersection_size(F.col("elements_1"), F.col("elements_2"))
    )
    similarity = jaccard(F.col("common_count"), F.col("size_1"), F.col("size_2"))
    return with_counts.select(
        "id_1", "id_2", "common_count", similarity.alias("jaccard")
    )


def find_pairs_above_threshold(
    sets: DataFrame, threshold: float, limit: int | None = None
) -> DataFrame:
    """Return all overlapping pairs of the materialized ``sets`` with a similarity of at least ``threshold``.

    The search is exact. It uses covering LSH if a sampled cost estimate favors it, and otherwise compares sets of
    similar size. With ``limit``, pairs that cannot rank in the top ``limit`` may be pruned.
    """
    sets = to_search_schema(sets)
    size_blocks = tiles.SizeSortedBlocks(sets, threshold)
    if threshold > 0 and size_blocks.n_sets:
        scheme = CoveringScheme.plan(
            min(threshold, _MAX_THRESHOLD), size_blocks.n_sets, size_blocks.n_elements
        )
        if (
            scheme
            and _estimate_cost_per_pair(sets, scheme) * math.comb(size_blocks.n_sets, 2)
            < size_blocks.n_pairs
        ):
            return find_pairs_by_shared_key(
                materialize(compute_signatures(sets, scheme)),
                sets,
                scheme,
                threshold,
                limit,
            )
    return _to_user_pairs(
        size_blocks.compare(tiles.make_threshold_reducer(threshold, limit))
    )


def _estimate_cost_per_pair(sets: DataFrame, scheme: CoveringScheme) -> float:
    """Estimate the scheme's cost per pair from a sample. Buckets of three or more sampled sets are costed as tiles."""
    sample_ids = materialize(
        sets.select("id").orderBy(F.xxhash64("id")).limit(_COST_SAMPLE_SIZE)
    )
    keys = compute_signatures(sets.join(F.broadcast(sample_ids), "id"), scheme).select(
        F.explode("keys").alias("key")
    )
    n = F.col("count")
    cost = F.sum(F.when(n == 2, _ENUMERATED_PAIR_COST).otherwise(n * (n - 1) / 2))
    return keys.groupBy("key").count().agg(cost).first()[0] / math.comb(
        sample_ids.count(), 2
    )


def find_similarity_lower_bound(sets: DataFrame, k: int, seed: int = SEED) -> float:
    """Return a lower bound on the ``k``-th highest similarity, or 0 if none is found. Runs in linear time.

    Samples one pair from each MinHash bucket and scores the most frequently sampled pairs.
    """
    sets = to_search_schema(sets)
    sample_hash = F.xxhash64("bucket", "id")
    pair_ids = F.min_by("id", sample_hash), F.max_by("id", sample_hash)
    sampled_pairs = (
        compute_signatures(
            sets,
            *(
                BandingScheme(width, _NUM_PROBE_BANDS, seed)
                for width in _PROBE_BAND_WIDTHS
            ),
        )
        .select("id", F.explode("keys").alias("bucket"))
        .groupBy("bucket")
        .agg(F.least(*pair_ids).alias("id_1"), F.greatest(*pair_ids).alias("id_2"))
        .filter(F.col("id_1") < F.col("id_2"))
    )
    by_frequency = (
        sampled_pairs.groupBy("id_1", "id_2")
        .count()
        .orderBy(F.desc("count"), "id_1", "id_2")
    )
    top_candidates = materialize(by_frequency.limit(10 * k))
    candidate_ids = top_candidates.select(
        F.explode(F.array("id_1", "id_2")).alias("id")
    )
    candidate_sets = skew_join(
        sets, candidate_ids, "id", "left_semi", table_rows=20 * k
    )
    top_pairs = (
        _compute_pair_similarity(top_candidates, candidate_sets)
        .orderBy(F.desc("jaccard"))
        .limit(k)
    )
    n_found, min_similarity = top_pairs.agg(F.count("*"), F.min("jaccard")).first()
    return min_similarity if n_found == k else 0.0


def choose_bands_for_lower_bound(
    lower_bound: float, hash_tables: int = HASH_TABLES, seed: int = SEED
) -> tuple[BandingScheme, float]:
    """Return a banding scheme and a threshold at or above which it has the recall of ``hash_tables`` single hashes or better."""
    lower_bound = min(lower_bound, _MAX_THRESHOLD)
    bands = lower_bound >= _MIN_BANDING_SIMILARITY and BandingScheme.plan(
        lower_bound, min(FALSE_NEGATIVE_RATE, (1 - lower_bound) ** hash_tables), seed
    )
    return (bands, lower_bound) if bands else (BandingScheme(1, hash_tables, seed), 0.0)


def find_top_pairs(
    sets: DataFrame,
    k: int = TOP_N,
    hash_tables: int | None = HASH_TABLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``k`` most similar pairs, ranked by similarity, then shared movies, then lowest ids.

    A pair with similarity s is missed with probability at most (1 - s) ** ``hash_tables``; pass ``None`` for an exact
    search. A lower bound on the top similarities is computed first and used as the search threshold. An approximate
    search computes that bound for ``2 * k`` pairs so that false negatives do not leave fewer than ``k`` results.
    """
    sets = limit_duplicate_sets(materialize(sets), k + 1)
    if not hash_tables:
        return rank_top_pairs(
            find_pairs_above_threshold(
                sets, find_similarity_lower_bound(sets, k, seed), k
            ),
            k,
        )
    bands, threshold = choose_bands_for_lower_bound(
        find_similarity_lower_bound(sets, 2 * k, seed + 1), hash_tables, seed
    )
    sets = to_search_schema(sets)
    return rank_top_pairs(
        find_pairs_by_shared_key(
            materialize(compute_signatures(sets, bands)), sets, bands, threshold, k
        ),
        k,
    )


def choose_join_bands(
    max_distance: float,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    seed: int = SEED,
    hash_budget: int = HASH_BUDGET,
    hash_tables: int = HASH_TABLES,
) -> BandingScheme:
    """Choose a banding scheme that misses a pair at ``max_distance`` with probability at most ``false_negative_rate``.

    Closer pairs are missed far less often. When ``max_distance`` is near 1, no scheme can guarantee that rate, so this
    falls back to ``hash_tables`` single hashes.
    """
    bands = BandingScheme.plan(
        min(1 - max_distance, _MAX_THRESHOLD), false_negative_rate, seed, hash_budget
    )
    return bands or BandingScheme(1, hash_tables, seed)


def similarity_join(
    sets: DataFrame, max_distance: float, bands: BandingScheme | None = None
) -> DataFrame:
    """Return the pairs ``user_1 < user_2`` that share a band and have a Jaccard distance strictly below ``max_distance``.

    Whether a pair is found depends only on its two sets and on ``bands``, which defaults to
    ``choose_join_bands(max_distance)``. Identical sets are never missed.
    """
    duplicates = DuplicateSetGroups(sets)
    bands = bands or choose_join_bands(max_distance)
    distinct_sets = to_search_schema(duplicates.distinct)
    across_groups = find_pairs_by_shared_key(
        materialize(compute_signatures(distinct_sets, bands)),
        distinct_sets,
        bands,
        1 - max_distance,
    )
    within_groups = duplicates.groups.filter(F.col("n_copies") > 1).select(
        "set_id", "set_id", "n_movies", F.lit(1.0)
    )
    set_pairs = across_groups.toDF("set_1", "set_2", "common_count", "jaccard").union(
        within_groups
    )
    matches = set_pairs.filter(
        F.col("jaccard") > float(1 - Fraction(str(max_distance)))
    )
    user_pairs = duplicates.for_each_member(
        duplicates.for_each_member(matches, "set_1", "first"), "set_2", "second"
    )
    return user_pairs.filter(
        (F.col("set_1") != F.col("set_2")) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias("user_1"),
        F.greatest("first", "second").alias("user_2"),
        "common_count",
        "jaccard",
    )
