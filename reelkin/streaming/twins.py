"""Incrementally maintain the most similar user pairs from a stream of ratings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.similarity.search import (
    PAIR_SCHEMA,
    choose_bands_for_lower_bound,
    rank_top_pairs,
    find_pairs_by_shared_key,
)
from reelkin.operators.similarity.sets import limit_duplicate_sets, to_search_schema
from reelkin.operators.similarity.signatures import compute_signatures
from reelkin.operators.skew import skew_join
from reelkin.operators.top import top_per_group
from reelkin.settings import MIN_HEAVY_RATINGS, TOP_N
from reelkin.sources.published import BatchTable, KeyedTable, SnapshotTable
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df
from reelkin.streaming.job import UpdatingJob

# Tried in order until one yields enough pairs: selective bands for near-duplicates, then single-hash bands.
_LSH_BAND_CONFIGS = [
    choose_bands_for_lower_bound(0.9),
    choose_bands_for_lower_bound(0.0),
]


class _TopPairsBuffer(NamedTuple):
    """The top ``pairs`` for one LSH config, in rank order. ``is_whole`` is true if the config can find no others."""

    pairs: list[Row]
    is_whole: bool


class SimilarUserPairs(UpdatingJob):
    """Publishes the most similar pairs of heavy raters after every micro-batch.

    The state holds each user's row count and movie set, so ratings from before they reached ``min_ratings`` are
    included. Signatures are computed once for the heavy raters changed by a batch and probed against the other users'
    stored band keys. The top ``2 * n`` pairs are buffered, and a full recompute runs only if updates deplete the
    buffer. The result always matches a full search over the current sets, regardless of batch boundaries.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        n: int = TOP_N,
        min_ratings: int = MIN_HEAVY_RATINGS,
    ) -> None:
        super().__init__(spark, base_dir)
        self._n = n
        self._reserve_size = 2 * n
        self._min_ratings = min_ratings
        version_schema = "user_id bigint, batch bigint"
        self._sets = KeyedTable(
            spark,
            f"{base_dir}/sets",
            f"{version_schema}, movies array<bigint>",
            "user_id",
            _get_latest_user_state,
        )
        self._keys = [
            BatchTable(
                spark,
                f"{base_dir}/keys_{config_idx}",
                f"{version_schema}, size bigint, keys array<bigint>",
                _get_latest_user_state,
            )
            for config_idx in range(len(_LSH_BAND_CONFIGS))
        ]
        buffer_schema = (
            f"search int, pairs array<struct<{PAIR_SCHEMA}>>, is_whole boolean"
        )
        self._reserves = SnapshotTable(spark, f"{base_dir}/reserves", buffer_schema)
        self._pairs = SnapshotTable(spark, f"{base_dir}/pairs", PAIR_SCHEMA)

    def transform(self, ratings: DataFrame) -> DataFrame:
        return (
            ratings.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_ratings"),
                F.collect_set("movie_id").alias("movies"),
            )
            .filter(F.col("n_ratings") >= self._min_ratings)
            .select("user_id", F.sort_array("movies").alias("movies"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            self._pairs.publish(self._pairs.read(), batch_id)
            return
        version = F.lit(batch_id).cast("bigint")
        self._sets.append(batch.withColumn("batch", version), batch_id)
        for key_table, (bands, _) in zip(self._keys, _LSH_BAND_CONFIGS):
            signatures = compute_signatures(
                to_search_schema(batch), bands
            ).withColumnRenamed("id", "user_id")
            key_table.append(
                signatures.drop("sketch").withColumn("batch", version), batch_id
            )

        previous_buffers = {
            config_idx: _TopPairsBuffer(*fields)
            for config_idx, *fields in self._reserves.read().collect()
        }
        buffers: list[_TopPairsBuffer] = []
        for config_idx in range(len(_LSH_BAND_CONFIGS)):
            buffers.append(
                self._updated(
                    config_idx,
                    previous_buffers.get(config_idx),
                    batch.select("user_id"),
                )
            )
            if len(buffers[-1].pairs) >= self._n:
                break
        rows = [(config_idx, *buffer) for config_idx, buffer in enumerate(buffers)]
        self._reserves.publish(
            create_local_df(self.spark, rows, self._reserves.schema), batch_id
        )
        self._pairs.publish(
            create_local_df(self.spark, buffers[-1].pairs[: self._n], PAIR_SCHEMA),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _updated(
        self, config_idx: int, buffer: _TopPairsBuffer | None, changed_users: DataFrame
    ) -> _TopPairsBuffer:
        """Replace the changed users' pairs, keeping results only down to the rank at which the buffer is complete."""
        if buffer:
            buffered_ids = [user_id for pair in buffer.pairs for user_id in pair[:2]]
            stale_ids = {
                user_id
                for (user_id,) in changed_users.filter(
                    F.col("user_id").isin(buffered_ids)
                ).collect()
            }
            unchanged_pairs = [
                pair for pair in buffer.pairs if stale_ids.isdisjoint(pair[:2])
            ]
            merged = sorted(
                unchanged_pairs + self._probe(config_idx, changed_users),
                key=_pair_sort_key,
            )
            confirmed_pairs = [
                pair
                for pair in merged
                if buffer.is_whole
                or _pair_sort_key(pair) <= _pair_sort_key(buffer.pairs[-1])
            ]
            if buffer.is_whole or len(confirmed_pairs) >= self._n:
                return _TopPairsBuffer(
                    confirmed_pairs[: self._reserve_size],
                    buffer.is_whole and len(confirmed_pairs) < self._reserve_size,
                )
        top_pairs = self._probe(config_idx, None)
        return _TopPairsBuffer(top_pairs, len(top_pairs) < self._reserve_size)

    def _probe(self, config_idx: int, changed_users: DataFrame | None) -> list[Row]:
        """Return the top pairs involving any of ``changed_users`` (all users if None), up to the buffer size."""
        (bands, threshold), signatures = (
            _LSH_BAND_CONFIGS[config_idx],
            self._keys[config_idx].read(),
        )
        if changed_users is None:
            signatures = materialize(signatures)
            sets = self._sets.read()
        else:
            flagged = skew_join(
                signatures,
                changed_users.withColumn("is_new", F.lit(True)),
                "user_id",
                "left",
            )
            signatures = materialize(flagged.fillna(False))
            band_keys = signatures.select(
                "user_id", "is_new", F.explode("keys").alias("key")
            )
            probe_keys = materialize(
                band_keys.filter("is_new").select("key").distinct()
            )
            candidate_users = materialize(
                skew_join(band_keys, probe_keys, "key", "left_semi")
                .select("user_id")
                .distinct()
            )
            sets = _get_latest_user_state(
                skew_join(
                    self._sets.entries_near(candidate_users),
                    candidate_users,
                    "user_id",
                    "left_semi",
                )
            )
        k = self._reserve_size
        sets = to_search_schema(
            limit_duplicate_sets(materialize(sets.drop("batch")), k + 1)
        )
        pairs = find_pairs_by_shared_key(
            signatures.withColumnRenamed("user_id", "id"), sets, bands, threshold, k
        )
        return sorted(
            rank_top_pairs(pairs, k).drop("rank").collect(), key=_pair_sort_key
        )


def _pair_sort_key(pair: Row) -> tuple:
    return -pair.jaccard, -pair.common_count, pair.user_1, pair.user_2


def _get_latest_user_state(versions: DataFrame) -> DataFrame:
    return top_per_group(versions, ["user_id"], [-F.col("batch")], 1).drop("rank")
