"""Nearest-neighbor search for users and movies. Reported similarities are always exact."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.similarity import tiles
from reelkin.operators.similarity.search import similarity_order
from reelkin.operators.similarity.sets import to_search_schema
from reelkin.operators.similarity.signatures import signatures
from reelkin.operators.skew import skew_join, disable_broadcast, add_row_numbers
from reelkin.operators.top import top_per_group
from reelkin.settings import NEIGHBORS, SEED, Limits
from reelkin.sources.scratch import materialize

MIN_AUDIENCE = 20

NUM_SORT_PASSES = 16
GROUP_SIZE = 256

_HASHES_PER_SORT_PASS = 24


def nearest_users(
    sets: DataFrame,
    n: int = NEIGHBORS,
    lineups: int | None = None,
    group_size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's top ``n`` neighbors as ``user_id``, ``rank``, ``neighbor_id``, ``common_count``, ``jaccard``.

    By default, all pairs are compared in tiles of bounded size. The search is exact but quadratic: a user's n-th
    neighbor is often barely more similar than a random user, so no MinHash key can isolate that neighbor.

    Passing ``lineups`` (the number of sort passes) or ``group_size`` selects a linear-time approximate search. Each
    pass sorts users by a different slice of their MinHash signature, which tends to make similar users adjacent
    (Bawa, Condie and Ganesan 2005), then compares them only within evenly sized groups of at most ``group_size``.
    This can miss even close neighbors, and recall drops as the number of users grows.
    """
    sets = materialize(to_search_schema(sets))
    reducer = tiles.make_top_neighbors_reducer(n)
    if lineups is None and group_size is None:
        pairs = tiles.SizeSortedBlocks(sets, threshold=0).compare(reducer)
    else:
        lineups = lineups or NUM_SORT_PASSES
        group_size = group_size or GROUP_SIZE
        n_groups = math.ceil(sets.count() / group_size) or 1
        pass_id = F.col("lineup")
        minhashes = materialize(signatures(sets, lineups * _HASHES_PER_SORT_PASS, seed))
        sort_keys = minhashes.withColumn(
            "lineup", F.explode(F.sequence(F.lit(0), F.lit(lineups - 1)))
        ).select(
            "id",
            pass_id,
            F.slice(
                "signature", pass_id * _HASHES_PER_SORT_PASS + 1, _HASHES_PER_SORT_PASS
            ).alias("stretch"),
        )
        group = F.floor((F.col("position") - 0.5) / F.col("n_rows") * n_groups)
        ranked = add_row_numbers(sort_keys, ["lineup"], ["stretch", "id"])
        members = ranked.select("id", (group * lineups + pass_id).alias("bucket")).join(
            disable_broadcast(sets), "id"
        )
        pairs = tiles.compare_in_buckets(
            members, tiles.BlockAssignment.by_hash(1), lineups * n_groups, reducer
        ).distinct()
    return _top_neighbors(pairs, n).toDF(
        "user_id", "rank", "neighbor_id", "common_count", "jaccard"
    )


def _top_neighbors(pairs: DataFrame, n: int) -> DataFrame:
    return top_per_group(pairs, ["id_1"], similarity_order("id_2"), n)


def similar_movies(
    ratings: DataFrame, min_audience: int = MIN_AUDIENCE, n: int = NEIGHBORS
) -> DataFrame:
    """Find each movie's exact top ``n`` neighbors by audience overlap, among movies with enough distinct raters.

    Audiences are unbounded, so they are sharded by user rather than collected whole. Cost is linear in the user count.
    """
    spark = ratings.sparkSession
    movie_users = materialize(
        ratings.select(F.col("movie_id").alias("id"), "user_id").dropna().distinct()
    )
    sizes = materialize(
        movie_users.groupBy("id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_audience)
    )
    n_movies, total_size, max_size = (
        sizes.agg(F.count("*"), F.sum("size"), F.max("size")).fillna(1).first()
    )
    max_block_size = total_size / tiles.choose_block_count(spark, n_movies) + max_size
    n_shards = math.ceil(max_block_size / (2 * Limits.of(spark).rows_per_task))
    shards = (
        skew_join(movie_users, sizes, "id", table_rows=n_movies)
        .groupBy(
            "id", "size", F.pmod(F.xxhash64("user_id"), F.lit(n_shards)).alias("bucket")
        )
        .agg(F.collect_list("user_id").alias("elements"))
    )
    pairs = tiles.compare_sharded(
        shards, n_movies, n_shards, tiles.make_top_neighbors_reducer(n)
    )
    return _top_neighbors(pairs, n).toDF(
        "movie_id", "rank", "neighbor_id", "common_count", "jaccard"
    )
