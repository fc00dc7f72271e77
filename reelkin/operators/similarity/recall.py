"""Measure the recall and candidate count of a plain MinHash search for different numbers of hash tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import to_matrix
from reelkin.operators.similarity import tiles
from reelkin.operators.similarity.search import find_top_pairs
from reelkin.operators.similarity.sets import to_search_schema
from reelkin.operators.similarity.signatures import signatures
from reelkin.settings import SEED, TOP_N
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df


def recall_report(
    sets: DataFrame,
    table_counts: Sequence[int] = (5, 32, 64),
    k: int = TOP_N,
    seed: int = SEED,
) -> DataFrame:
    """Report, per ``num_hashes``, how many pairs collide on any hash and the recall of the true top ``k`` pairs.

    Candidate pairs are counted in a single pass over tiles of signatures, without being materialized.
    """
    spark = sets.sparkSession
    sets = materialize(sets)
    minhashes = materialize(signatures(to_search_schema(sets), max(table_counts), seed))
    prefixes = minhashes.withColumn(
        "num_hashes", F.explode(F.lit(list(table_counts)))
    ).select("num_hashes", "id", F.slice("signature", 1, F.col("num_hashes")))
    has_collision = F.array_contains(
        F.zip_with("hashes_1", "hashes_2", lambda left, right: left == right), True
    )
    true_pairs = F.broadcast(find_top_pairs(sets, k, hash_tables=None, seed=seed))
    pairs_with_hashes = F.broadcast(
        prefixes.toDF("num_hashes", "user_1", "hashes_1").join(true_pairs, "user_1")
    )
    recall_stats = (
        prefixes.toDF("num_hashes", "user_2", "hashes_2")
        .join(pairs_with_hashes, ["num_hashes", "user_2"])
        .groupBy("num_hashes")
        .agg(
            F.count("*").alias("n_true"),
            F.count_if(has_collision).alias("n_found"),
            F.avg(1 - (1 - F.col("jaccard")) ** F.col("num_hashes")).alias(
                "expected_recall"
            ),
        )
    )
    count_cols = ["n_true", "n_candidates", "n_found"]
    return (
        create_local_df(spark, zip(table_counts), "num_hashes int")
        .join(_count_candidates(minhashes, table_counts), "num_hashes", "left")
        .join(recall_stats, "num_hashes", "left")
        .fillna(0, count_cols)
        .select(
            "num_hashes",
            *count_cols,
            F.try_divide("n_found", "n_true").alias("recall"),
            "expected_recall",
        )
    )


def _count_candidates(minhashes: DataFrame, table_counts: Sequence[int]) -> DataFrame:
    """Count candidate pairs over deduplicated signatures. Here ``size`` is the number of users sharing a signature."""

    def count_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        has_collision = np.zeros((len(left), len(right)), bool)
        totals = {}
        left_counts = left["size"].to_numpy()
        right_counts = right["size"].to_numpy()
        for n_hashes, values in enumerate(
            zip(to_matrix(left["elements"]).T, to_matrix(right["elements"]).T), 1
        ):
            has_collision |= np.equal.outer(*values)
            if n_hashes in table_counts:
                n_pairs = int(left_counts @ has_collision @ right_counts)
                totals[n_hashes] = (
                    (n_pairs - int(left_counts.sum())) // 2
                    if left is right
                    else n_pairs
                )
        return pa.table(
            {
                "num_hashes": pa.array(list(totals), pa.int32()),
                "n_pairs": list(totals.values()),
            }
        )

    deduplicated = minhashes.groupBy(F.col("signature").alias("elements")).agg(
        F.min("id"), F.count("*")
    )
    members = materialize(deduplicated.toDF("elements", "id", "size")).withColumn(
        "bucket", F.lit(0)
    )
    n_blocks = tiles.choose_block_count(minhashes.sparkSession, members.count())
    per_tile = tiles.apply_per_tile(
        members,
        tiles.BlockAssignment.by_hash(n_blocks),
        math.comb(n_blocks + 1, 2),
        count_pairs,
        "num_hashes int, n_pairs bigint",
    )
    return per_tile.groupBy("num_hashes").agg(F.sum("n_pairs").alias("n_candidates"))
