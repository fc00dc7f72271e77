"""Find the pairs of heavy raters with the most similar histories ("twins") and check if their ratings correlate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.activity import count_ratings_by
from reelkin.operators.pairs import (
    cohort_correlations,
    mean_correlation,
    sample_random_pairs,
)
from reelkin.operators.similarity.search import PAIR_SCHEMA, find_top_pairs
from reelkin.operators.similarity.sets import movie_sets
from reelkin.operators.similarity.signatures import min_hash_arrays
from reelkin.operators.similarity.stored import SignatureSearch
from reelkin.settings import HASH_TABLES, MIN_HEAVY_RATINGS, SEED, TOP_N
from reelkin.sources.csv_files import read_inferred_csv, write_csv
from reelkin.sources.files import require_disjoint_paths, require_input
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import read_ratings, create_local_df, write_parquet

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = "pair_type string, avg_correlation double"


def cohort_names(n: int = TOP_N, heavy_controls: bool = False) -> tuple[str, str]:
    """Return the ``pair_type`` labels for the top pairs and the control pairs."""
    return f"top_{n}_pairs", f"random_{'heavy' if heavy_controls else n}_pairs"


def find_twins(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    n: int = TOP_N,
    min_ratings: int = MIN_HEAVY_RATINGS,
    num_hash_tables: int | None = HASH_TABLES,
    seed: int = SEED,
) -> None:
    """Overwrite a CSV directory with the ``n`` most similar pairs by rank. Without hash tables, the search is exact."""
    require_disjoint_paths(spark, ratings_path, pairs_path)
    pairs = find_top_pairs(
        movie_sets(read_ratings(spark, ratings_path), min_ratings),
        n,
        num_hash_tables,
        seed,
    )
    write_csv(pairs.orderBy("rank").drop("rank"), pairs_path)


def write_signatures(
    spark: SparkSession,
    ratings_path: str,
    signatures_path: str,
    num_hashes: int = HASH_TABLES,
    seed: int = SEED,
) -> None:
    """Overwrite a Parquet table with every user's MinHash ``signature``."""
    require_disjoint_paths(spark, ratings_path, signatures_path)
    write_parquet(
        min_hash_arrays(read_ratings(spark, ratings_path), num_hashes, seed),
        signatures_path,
    )


def find_twins_by_signatures(
    spark: SparkSession,
    signatures_path: str,
    ratings_path: str,
    pairs_path: str,
    n: int = TOP_N,
    min_ratings: int = MIN_HEAVY_RATINGS,
) -> SignatureSearch:
    """Like ``find_twins``, but the candidates are exactly the pairs whose stored signatures match at any index."""
    require_input(spark, signatures_path, "the signatures")
    for source in (signatures_path, ratings_path):
        require_disjoint_paths(spark, source, pairs_path)
    signatures = spark.read.schema("user_id bigint, signature array<bigint>").parquet(
        signatures_path
    )
    search = SignatureSearch(
        signatures, movie_sets(read_ratings(spark, ratings_path), min_ratings), n
    )
    write_csv(search.pairs.orderBy("rank").drop("rank"), pairs_path)
    return search


def read_twins(
    spark: SparkSession, pairs_path: str, schema: str = PAIR_SCHEMA
) -> DataFrame:
    require_input(spark, pairs_path, "the twin pairs")
    return read_inferred_csv(spark, pairs_path, schema)


def validate_twins(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    comparison_path: str,
    n: int = TOP_N,
    seed: int = SEED,
    control_min_ratings: int = 1,
) -> DataFrame:
    """Overwrite a CSV directory with the mean rating correlation of the stored top pairs and of ``n`` random pairs.

    The random control pairs are sampled from users with at least ``control_min_ratings`` ratings. Sampling from heavy
    raters shows whether rating volume alone explains the correlation of the top pairs. Returns every pair with
    ``n_shared``, ``pearson`` and its cohort's ``avg_correlation``.
    """
    for source in (ratings_path, pairs_path):
        require_disjoint_paths(spark, source, comparison_path)
    ratings = read_ratings(spark, ratings_path)
    labels = cohort_names(n, heavy_controls=control_min_ratings > 1)
    top_pairs = read_twins(
        spark, pairs_path, "user_1 bigint, user_2 bigint"
    ).withColumn("pair_type", F.lit(labels[0]))
    eligible = (
        count_ratings_by(ratings, "user_id")
        .filter(F.col("n_ratings") >= control_min_ratings)
        .select("user_id")
    )
    control_pairs = sample_random_pairs(eligible, n, seed).withColumn(
        "pair_type", F.lit(labels[1])
    )
    pair_correlations = materialize(
        cohort_correlations(materialize(top_pairs.unionByName(control_pairs)), ratings)
    )

    cohort_means = mean_correlation(pair_correlations, "pair_type").select(
        "pair_type", "avg_correlation"
    )
    mean_by_cohort = dict(cohort_means.take(len(labels)))
    comparison = [(label, mean_by_cohort.get(label)) for label in labels]
    write_csv(
        create_local_df(spark, comparison, COMPARISON_SCHEMA).coalesce(1),
        comparison_path,
    )
    for label, mean in comparison:
        log.info(
            "Mean correlation of %s: %s",
            label,
            "undefined" if mean is None else f"{mean:.4f}",
        )
    return pair_correlations.join(cohort_means, "pair_type")
