"""Build and deduplicate per-user movie sets. Set size is bounded by the catalog, regardless of a user's row count."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelkin.operators.activity import prune_light_users
from reelkin.operators.skew import (
    fits_broadcast,
    skew_join,
    salted_join,
    aggregate_by_key,
)
from reelkin.operators.top import top_per_group
from reelkin.settings import Limits
from reelkin.sources.scratch import materialize

FINGERPRINT_COLUMNS = ["print_1", "print_2"]


def movie_sets(ratings: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Return the sorted, distinct ``movies`` of each user with at least ``min_ratings`` rows, counting null movie ids.

    Rows are first deduplicated by user and movie, which spreads a hot key such as a shared account across all tasks.
    """

    def collect_sets(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "movie_id")
            .count()
            .groupBy("user_id")
            .agg(
                F.sum("count").alias("n_ratings"),
                F.collect_list("movie_id").alias("movies"),
            )
            .filter(F.col("n_ratings") >= min_ratings)
            .select("user_id", F.sort_array("movies").alias("movies"))
        )

    user_movies = ratings.select("user_id", "movie_id").filter(
        F.col("user_id").isNotNull()
    )
    return aggregate_by_key(
        prune_light_users(user_movies, min_ratings), ["user_id"], collect_sets
    )


def movie_dimension(ratings: DataFrame) -> DataFrame:
    """Return a single row with the ``dimension`` of a vector indexed by movie id."""
    return ratings.agg((F.max("movie_id") + 1).alias("dimension"))


def sparse_vectors(ratings: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Encode each set as a binary sparse vector: its ``dimension``, the indices ``movies``, and ``weights`` of 1."""
    return movie_sets(ratings, min_ratings).select(
        "user_id",
        movie_dimension(ratings).scalar().alias("dimension"),
        "movies",
        F.array_repeat(F.lit(1.0), F.size("movies")).alias("weights"),
    )


def as_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Add a ``features`` column of ``pyspark.ml`` vectors to the output of ``sparse_vectors``."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.col("dimension").alias("size"),
        F.col("movies").alias("indices"),
        F.col("weights").alias("values"),
    )
    vector_json = F.to_json(F.array(vector_struct))
    return vectors.withColumn(
        "features",
        F.from_json(vector_json, ArrayType(VectorUDT()), {"mode": "FAILFAST"})[0],
    )


def to_search_schema(sets: DataFrame) -> DataFrame:
    """Convert users' movie sets to the search schema (``id``, ``size``, ``elements``) and drop empty sets."""
    return (
        sets.select("user_id", F.size("movies"), "movies")
        .toDF("id", "size", "elements")
        .filter(F.col("size") > 0)
    )


def compute_fingerprints(sets: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint shared by identical sets. Empty sets match nothing, so each gets a unique one."""
    hash_inputs = [
        *sets.drop("user_id").columns,
        F.when(F.size("movies") == 0, F.col("user_id")),
    ]
    hash_columns = [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
    return sets.select(
        "user_id", F.size("movies").cast("bigint").alias("n_movies"), *hash_columns
    )


def limit_duplicate_sets(sets: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest user ids in each group of materialized sets that match on all other columns.

    Ties are broken by lowest id, so any pair with a dropped duplicate ranks below ``max_copies - 1`` pairs with
    retained copies of that set.
    """
    if (
        compute_fingerprints(sets)
        .groupBy(FINGERPRINT_COLUMNS)
        .count()
        .filter(F.col("count") > max_copies)
        .isEmpty()
    ):
        return sets
    retained_ids = materialize(
        top_per_group(
            compute_fingerprints(sets), FINGERPRINT_COLUMNS, ["user_id"], max_copies
        ).select("user_id")
    )
    return materialize(skew_join(sets, retained_ids, "user_id", "left_semi"))


class DuplicateSetGroups:
    """Groups users with identical sets so that a search processes each group once, regardless of its size.

    ``members`` has one row per user, with ``set_id`` (the group's lowest user id), ``n_copies`` (the group size) and
    ``n_movies``. ``distinct`` holds the deduplicated sets, each under its group's lowest user id.
    """

    def __init__(self, sets: DataFrame) -> None:
        sets = materialize(sets)
        self.n_users = sets.count()
        fingerprints = compute_fingerprints(sets)
        groups = fingerprints.groupBy(FINGERPRINT_COLUMNS).agg(
            F.min("user_id").alias("set_id"), F.count("*").alias("n_copies")
        )
        self.members = materialize(
            skew_join(
                fingerprints, groups, FINGERPRINT_COLUMNS, table_rows=self.n_users
            ).drop(*FINGERPRINT_COLUMNS)
        )
        duplicate_ids = self.members.filter(F.col("user_id") != F.col("set_id")).select(
            "user_id"
        )
        self.distinct = skew_join(
            sets, duplicate_ids, "user_id", "left_anti", table_rows=self.n_users
        )

    @property
    def groups(self) -> DataFrame:
        return self.members.filter(F.col("user_id") == F.col("set_id")).drop("user_id")

    def for_each_member(
        self, df: DataFrame, set_id_col: str, user_id_col: str
    ) -> DataFrame:
        """Expand each row to one row per member of the group in ``set_id_col``, spreading the work across the cluster."""
        members = self.members.select(
            F.col("set_id").alias(set_id_col),
            F.col("user_id").alias(user_id_col),
            "n_copies",
        )
        if fits_broadcast(members, self.n_users):
            repartitioned = df.repartition(
                Limits.of(df.sparkSession).cores, *df.columns
            )
            return repartitioned.join(F.broadcast(members), set_id_col).drop("n_copies")
        return salted_join(members, df, [set_id_col], weight=F.col("n_copies")).drop(
            "n_copies"
        )
