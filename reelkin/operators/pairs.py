"""Movie overlap and rating correlation for given user pairs."""

from __future__ import annotations

import math
import random
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import jaccard, intersection_size, pearson
from reelkin.functions.values import all_not_null, is_finite
from reelkin.operators.skew import (
    NARROW_ROW_BYTES,
    fits_broadcast,
    skew_join,
    disable_broadcast,
    salted_join,
)
from reelkin.operators.top import top_overall
from reelkin.settings import SEED, TOP_N, Limits
from reelkin.sources.scratch import materialize

PAIR = ["user_1", "user_2"]

SKETCH_SIZE = 512


def canonicalize_pairs(pairs: DataFrame, *labels: str) -> DataFrame:
    """Order each pair as ``user_1 < user_2`` and deduplicate per ``labels``, dropping self-pairs and nulls."""
    valid = pairs.filter(
        all_not_null(*PAIR, *labels) & (F.col("user_1") != F.col("user_2"))
    )
    return valid.select(
        *labels, F.least(*PAIR).alias("user_1"), F.greatest(*PAIR).alias("user_2")
    ).distinct()


def sample_random_pairs(
    users: DataFrame, n: int = TOP_N, seed: int = SEED
) -> DataFrame:
    """Uniformly sample ``n`` pairs of the distinct ``users`` without replacement, or all pairs if there are fewer.

    Index pairs are sampled first, which requires only the user count. The sampled indices (at most 2n) are then
    mapped to the first users in a seeded hash order.
    """
    users = materialize(users)
    index_pairs = _sample_index_pairs(users.count(), n, random.Random(seed))
    ranked_users = top_overall(
        users, [F.xxhash64(F.lit(seed), "user_id"), "user_id"], 2 * n
    )
    by_rank = ranked_users.agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "user_id"))).alias("users")
    )
    sampled = by_rank.withColumn(
        "seats", F.explode(F.from_json(F.lit(str(index_pairs)), "array<array<int>>"))
    )
    first, second = (F.col("users")[F.col("seats")[side]] for side in (0, 1))
    return sampled.select(
        F.least(first, second).alias("user_1"),
        F.greatest(first, second).alias("user_2"),
    )


def _sample_index_pairs(n_users: int, n: int, rng: random.Random) -> list[list[int]]:
    """Sample distinct pair ids (Floyd's algorithm), decode them to index pairs, and renumber the indices from 1."""
    n_pairs = math.comb(n_users, 2)
    pair_ids: set[int] = set()
    for max_id in range(max(0, n_pairs - n), n_pairs):
        pair_id = rng.randint(0, max_id)
        pair_ids.add(max_id if pair_id in pair_ids else pair_id)
    upper_indices = {
        pair_id: (1 + math.isqrt(1 + 8 * pair_id)) // 2 for pair_id in sorted(pair_ids)
    }
    pairs = [
        (pair_id - math.comb(upper, 2), upper)
        for pair_id, upper in upper_indices.items()
    ]
    rank_by_index = {
        index: rank
        for rank, index in enumerate(
            sorted({index for pair in pairs for index in pair}), 1
        )
    }
    return [[rank_by_index[index] for index in pair] for pair in pairs]


class PairComparison:
    """Compares the two users in each given pair. Only those users' ratings are shuffled."""

    def __init__(self, pairs: DataFrame, ratings: DataFrame) -> None:
        self._pairs = materialize(canonicalize_pairs(pairs))
        self._n_pairs = self._pairs.count()
        pair_users = self._pairs.select(
            F.explode(F.array(*PAIR)).alias("user_id")
        ).distinct()
        valid_ratings = ratings.filter(all_not_null("user_id", "movie_id")).select(
            "user_id", "movie_id", "rating"
        )
        self._ratings = skew_join(
            valid_ratings,
            pair_users,
            "user_id",
            "left_semi",
            table_rows=2 * self._n_pairs,
        )
        self._limits = Limits.of(ratings.sparkSession)
        self._all_ratings = ratings

    @cached_property
    def _n_tasks(self) -> int:
        """Row-based task count. Spark's sizing by compressed bytes lets millions of narrow rows into one hash table."""
        return self._limits.tasks_for(self._all_ratings.count())

    def _with_both(
        self,
        per_user: DataFrame,
        name: str,
        how: str,
        row_bytes: int = NARROW_ROW_BYTES,
    ) -> DataFrame:
        """Join the per-user column ``name`` to both users of each pair, as ``name_1`` and ``name_2``."""
        pairs = self._pairs
        for side in (1, 2):
            lookup = per_user.select(
                F.col("user_id").alias(f"user_{side}"),
                F.col(name).alias(f"{name}_{side}"),
            )
            pairs = skew_join(
                pairs,
                lookup,
                f"user_{side}",
                how,
                table_rows=2 * self._n_pairs,
                row_bytes=row_bytes,
            )
        return pairs

    def _sizes_and_shared(self) -> tuple[DataFrame, DataFrame]:
        """Return the pairs with their set sizes, and one row per shared movie with both (nullable) mean ratings.

        Each pair is expanded over its shorter rating history, which then probes the longer one. This keeps the cost
        low for users with very large histories, regardless of how many pairs they appear in.
        """
        mean_rating = F.avg(F.when(is_finite("rating"), F.col("rating")))
        by_user_movie = self._ratings.repartition(
            self._n_tasks, "user_id", "movie_id"
        ).groupBy("user_id", "movie_id")
        avg_ratings = materialize(by_user_movie.agg(mean_rating.alias("rating")))
        sizes = avg_ratings.groupBy("user_id").agg(F.count("*").alias("n_movies"))
        pair_sizes = self._with_both(sizes, "n_movies", "left").fillna(0)
        pair_sizes = materialize(pair_sizes.select(*PAIR, "n_movies_1", "n_movies_2"))

        first_is_shorter = F.col("n_movies_1") <= F.col("n_movies_2")
        probe_pairs = pair_sizes.select(
            F.when(first_is_shorter, F.col("user_1"))
            .otherwise(F.col("user_2"))
            .alias("user_id"),
            F.when(first_is_shorter, F.col("user_2"))
            .otherwise(F.col("user_1"))
            .alias("partner"),
            F.least("n_movies_1", "n_movies_2").alias("steps"),
        )
        per_partner = probe_pairs.groupBy("partner").agg(
            F.count("*").alias("n_pairs"), F.sum("steps").alias("steps")
        )
        max_pairs, n_probes = (
            per_partner.agg(F.max("n_pairs"), F.sum("steps")).fillna(0).first()
        )
        n_tasks = self._limits.tasks_for(n_probes + avg_ratings.count())
        if n_tasks == self._limits.cores and fits_broadcast(probe_pairs, self._n_pairs):
            probes = avg_ratings.join(F.broadcast(probe_pairs), "user_id")
        else:
            probes = salted_join(
                probe_pairs,
                avg_ratings,
                ["user_id"],
                weight=F.col("steps"),
                n_tasks=n_tasks,
            )
        # Each (partner, movie_id) is probed at most once per pair, so it takes very many pairs to make it a hot key.
        keys = ["partner", "movie_id"]
        partners = avg_ratings.toDF("partner", "movie_id", "partner_rating")
        if max_pairs > self._limits.rows_per_task:
            shared = salted_join(materialize(probes), partners, keys, n_tasks=n_tasks)
        else:
            shared = probes.repartition(n_tasks, *keys).join(
                disable_broadcast(partners.repartition(n_tasks, *keys)), keys
            )

        is_canonical = F.col("user_id") < F.col("partner")
        return pair_sizes, shared.select(
            F.least("user_id", "partner").alias("user_1"),
            F.greatest("user_id", "partner").alias("user_2"),
            "movie_id",
            F.when(is_canonical, F.col("rating"))
            .otherwise(F.col("partner_rating"))
            .alias("rating_1"),
            F.when(is_canonical, F.col("partner_rating"))
            .otherwise(F.col("rating"))
            .alias("rating_2"),
        )

    def co_ratings(self) -> DataFrame:
        """Return both users' ratings of each movie that both gave a finite rating. Duplicate ratings are averaged."""
        _, shared = self._sizes_and_shared()
        return shared.filter(all_not_null("rating_1", "rating_2"))

    def measures(self) -> DataFrame:
        """Return one row of similarity metrics per pair, including pairs with no shared movies.

        ``n_movies_1``, ``n_movies_2``, ``common_count`` and ``jaccard`` describe the movie sets, ignoring rating
        values. ``pearson`` is the correlation over the ``n_shared`` co-ratings, or null where it is undefined.
        """
        pair_sizes, shared = self._sizes_and_shared()
        overlap_stats = shared.groupBy(PAIR).agg(
            F.count("*").alias("common_count"),
            F.count_if(all_not_null("rating_1", "rating_2")).alias("n_shared"),
            pearson(F.col("rating_1"), F.col("rating_2")).alias("pearson"),
        )
        metrics = pair_sizes.join(overlap_stats, PAIR, "left").fillna(
            0, ["common_count", "n_shared"]
        )
        return metrics.withColumn(
            "jaccard",
            jaccard(F.col("common_count"), F.col("n_movies_1"), F.col("n_movies_2")),
        )

    def jaccard_estimates(
        self, sketch_size: int = SKETCH_SIZE, seed: int = SEED
    ) -> DataFrame:
        """Estimate Jaccard similarity from bottom-k sketches: each user's ``sketch_size`` smallest movie hashes.

        Up to the lower of their two cutoffs, both sketches contain every hash of their sets, giving a uniform sample
        of the union. The result is exact when both histories fit in their sketches.
        """
        hashes = F.slice(
            F.sort_array(F.collect_list(F.xxhash64(F.lit(seed), "movie_id"))),
            1,
            sketch_size,
        )
        user_movies = (
            self._ratings.drop("rating")
            .repartition(self._n_tasks, "user_id", "movie_id")
            .distinct()
        )
        by_user = user_movies.repartition(self._n_tasks, "user_id").groupBy("user_id")
        sketches = materialize(by_user.agg(hashes.alias("sketch")))
        cutoffs = [F.get(f"sketch_{side}", sketch_size - 1) for side in (1, 2)]
        pair_sketches = self._with_both(
            sketches, "sketch", "inner", row_bytes=8 * sketch_size
        )
        pair_sketches = pair_sketches.withColumn(
            "end", F.least(*cutoffs, F.lit(2**63 - 1))
        )
        sizes = [
            F.size(F.filter(f"sketch_{side}", lambda value: value <= F.col("end")))
            for side in (1, 2)
        ]
        estimate = jaccard(
            intersection_size(F.col("sketch_1"), F.col("sketch_2")), *sizes
        )
        return pair_sketches.select(*PAIR, estimate.alias("jaccard_estimate"))


def mean_correlation(per_pair: DataFrame, *keys: str) -> DataFrame:
    """Return the unweighted mean of the non-null correlations, with total and non-null pair counts."""
    return per_pair.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"),
        F.count("pearson").alias("n_defined"),
        F.avg("pearson").alias("avg_correlation"),
    )


def cohort_correlations(cohorts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``n_shared`` and ``pearson`` per pair and ``pair_type`` label. Each pair is computed only once."""
    labeled = canonicalize_pairs(cohorts, "pair_type")
    metrics = PairComparison(labeled, ratings).measures()
    return labeled.join(metrics, PAIR).select("pair_type", *PAIR, "n_shared", "pearson")


def correlation_by_overlap(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the mean correlation per ``band``, one of ten equal-width Jaccard similarity bins."""
    bin_index = F.expr(
        "10 * common_count div greatest(n_movies_1 + n_movies_2 - common_count, 1)"
    )
    binned = (
        PairComparison(pairs, ratings)
        .measures()
        .withColumn("band", F.least(bin_index, F.lit(9)).cast("int"))
    )
    return mean_correlation(binned, "band")
