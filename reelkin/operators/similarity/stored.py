"""Similarity search over precomputed MinHash signatures, so every match or miss can be traced to one stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.similarity.search import rank_top_pairs, find_pairs_by_shared_key
from reelkin.operators.similarity.sets import limit_duplicate_sets, to_search_schema
from reelkin.operators.similarity.signatures import BandingScheme
from reelkin.operators.skew import skew_join, disable_broadcast
from reelkin.settings import TOP_N
from reelkin.sources.scratch import materialize

# Counting candidates generates one row per user and subset of the hashes, so its cost is exponential.
MAX_COUNTED_HASHES = 12


class SignatureSearch:
    """Finds the top ``k`` ``pairs`` among the *candidates*: users whose signatures match at one or more indices.

    No signatures are computed here. Only users with a ``signature`` and a non-empty set are included.
    """

    def __init__(self, signatures: DataFrame, sets: DataFrame, k: int = TOP_N) -> None:
        self._users = materialize(
            sets.filter(F.size("movies") > 0).join(
                disable_broadcast(signatures), "user_id"
            )
        )
        (self._num_hashes,) = (
            self._users.agg(F.max(F.size("signature"))).fillna(1).first()
        )
        retained_users = limit_duplicate_sets(self._users, k + 1)
        keys = F.transform("signature", lambda value, index: F.xxhash64(index, value))
        user_keys = retained_users.select("user_id", F.size("movies"), keys).toDF(
            "id", "size", "keys"
        )
        scored_pairs = find_pairs_by_shared_key(
            materialize(user_keys),
            to_search_schema(retained_users),
            BandingScheme(1, self._num_hashes),
            0.0,
            k,
        )
        self.pairs = materialize(rank_top_pairs(scored_pairs, k))

    def per_user(self) -> DataFrame:
        """Return each user's ``signature``, ``n_candidates``, and ``twins`` with their ``common_counts`` and ``jaccards``."""
        both_directions = F.stack(
            F.lit(2), "user_1", "user_2", "user_2", "user_1"
        ).alias("user_id", "twin")
        entries = F.sort_array(
            F.collect_list(F.struct("rank", "twin", "common_count", "jaccard"))
        ).alias("entries")
        neighbors = (
            self.pairs.select("*", both_directions).groupBy("user_id").agg(entries)
        )
        with_counts = self._users.drop("movies").join(
            disable_broadcast(self._candidate_counts()), "user_id", "left"
        )
        array_columns = {
            f"{name}s": F.coalesce(f"entries.{name}", F.array())
            for name in ("twin", "common_count", "jaccard")
        }
        joined = with_counts.fillna(0, "n_candidates").join(
            F.broadcast(neighbors), "user_id", "left"
        )
        return joined.withColumns(array_columns).drop("entries")

    def _candidate_counts(self) -> DataFrame:
        """Count candidates per user by inclusion-exclusion over subsets of signature indices, without generating pairs."""
        if self._num_hashes > MAX_COUNTED_HASHES:
            raise ValueError(
                f"Candidates can be counted for signatures of at most {MAX_COUNTED_HASHES} values"
            )
        subset_mask = F.col("subset")
        values = F.filter(
            "signature", lambda _, index: F.bit_get(subset_mask, index) == 1
        )
        subsets = self._users.withColumn(
            "subset", F.explode(F.sequence(F.lit(1), F.lit(2**self._num_hashes - 1)))
        )
        subset_keys = subsets.select(
            "user_id", subset_mask, F.xxhash64(subset_mask, values).alias("key")
        )
        shared_keys = materialize(
            subset_keys.groupBy("key").count().filter(F.col("count") > 1)
        )
        signed_count = (F.bit_count(subset_mask) % 2 * 2 - 1) * (F.col("count") - 1)
        return (
            skew_join(subset_keys, shared_keys, "key")
            .groupBy("user_id")
            .agg(F.sum(signed_count).alias("n_candidates"))
        )
