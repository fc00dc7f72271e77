"""Length-bucketed training batches: sequences are batched within buckets chosen to minimize padding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.tokenizer import Tokenizer
from reelkin.operators.skew import skew_join, add_running_totals
from reelkin.settings import SEED, Limits
from reelkin.sources.scratch import materialize

_SHARDS_PER_TASK = 32


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimize the total padding.

    ``lengths`` is sorted ascending, and ``counts[i]`` sequences have length ``lengths[i]``. The optimal start of the
    last bucket is non-decreasing in its end, so each dynamic programming layer is computed by divide and conquer.
    """
    n = len(lengths)
    prefix_counts = np.append(0, np.cumsum(counts))
    cost = np.append(0, lengths) * prefix_counts
    starts_by_layer = [np.zeros(n + 1, np.int64)]
    for _ in range(min(n_buckets, n) - 1):
        prev_cost = cost
        cost = np.zeros_like(cost)
        starts = np.zeros(n + 1, np.int64)
        stack = [(1, n, 0, n - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = prev_cost[candidates] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[candidates]
                )
                start = min_start + int(totals.argmin())
                cost[end], starts[end] = totals[start - min_start], start
                stack += [
                    (low, end - 1, min_start, start),
                    (end + 1, high, start, max_start),
                ]
        starts_by_layer.append(starts)

    boundaries, end = [], n
    for starts in reversed(starts_by_layer):
        if end:
            boundaries.append(int(lengths[end - 1]))
            end = starts[end]
    return boundaries[::-1]


@dataclass(frozen=True)
class BucketPacker:
    """Splits documents into sequences of at most ``max_length`` tokens and assigns them to batches.

    Every document gets the tokenizer's end token, so a null or empty text yields a one-token sequence. Long texts are
    split, never truncated. A batch holds as many sequences from one bucket as fit in ``token_budget`` when padded to
    the bucket length; only a bucket's last batch may hold fewer. Within a bucket, sequences are ordered by a hash of
    ``seed`` and their content, independent of input order and partitioning.
    """

    tokenizer: Tokenizer
    max_length: int = 2048
    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "Packing needs a bucket, and a token budget that holds a sequence of the maximum length"
            )

    def pack(self, docs: DataFrame, with_tokens: bool = False) -> DataFrame:
        """Return one row per sequence, covering ``n_tokens`` tokens of ``doc_id`` starting at ``first_token``.

        Each sequence is assigned a ``slot`` in batch ``batch_id``, in a ``bucket`` of length ``padded_length``. Indices
        are zero-based and contiguous. ``with_tokens`` adds ``token_ids``. Other columns of ``docs`` are dropped.
        """
        sequences = materialize(
            self._sequences(docs, with_tokens).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        # Safe to collect: the histogram has at most max_length rows.
        histogram = sorted(sequences.groupBy("n_tokens").count().collect())
        lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        boundaries = np.array(
            optimal_boundaries(lengths, counts, self.n_buckets) or [self.max_length]
        )
        bucket_sizes = np.zeros_like(boundaries)
        np.add.at(bucket_sizes, np.searchsorted(boundaries, lengths), counts)
        batch_sizes = self.token_budget // boundaries
        n_batches = -(-bucket_sizes // batch_sizes)

        def lookup_by_bucket(values: np.ndarray) -> Column:
            return F.lit(values.tolist()).cast("array<bigint>")[F.col("bucket")]

        bucket = sum(
            (F.col("n_tokens") > boundary).cast("int")
            for boundary in boundaries.tolist()
        )
        ranked = _assign_bucket_positions(
            sequences.withColumn("bucket", bucket), int(counts.sum()), len(boundaries)
        )
        batch_in_bucket = F.call_function(
            "div", F.col("position"), lookup_by_bucket(batch_sizes)
        )
        return ranked.select(
            "doc_id",
            "first_token",
            "n_tokens",
            "bucket",
            lookup_by_bucket(boundaries).alias("padded_length"),
            (
                lookup_by_bucket(np.cumsum(n_batches) - n_batches) + batch_in_bucket
            ).alias("batch_id"),
            (F.col("position") % lookup_by_bucket(batch_sizes)).alias("slot"),
            *(["token_ids"] if with_tokens else []),
        )

    def batches(self, docs: DataFrame) -> DataFrame:
        """Return one row per training batch: ``doc_ids``, unpadded ``lengths`` and ``token_ids`` padded with end IDs."""
        padding = F.array_repeat(
            F.lit(self.tokenizer.end_id()), F.expr("int(padded_length - n_tokens)")
        )
        entry = F.struct(
            "slot",
            "doc_id",
            "n_tokens",
            F.concat("token_ids", padding).alias("token_ids"),
        )
        by_batch = (
            self.pack(docs, with_tokens=True)
            .repartition("batch_id")
            .groupBy("batch_id", "padded_length")
        )
        return by_batch.agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        ).select(
            "batch_id",
            "padded_length",
            F.col("entries.doc_id").alias("doc_ids"),
            F.col("entries.n_tokens").alias("lengths"),
            F.col("entries.token_ids").alias("token_ids"),
        )

    def _sequences(self, docs: DataFrame, with_tokens: bool) -> DataFrame:
        first_token = F.col("first_token")
        doc_hash = F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("identity")
        if with_tokens:
            ids = F.array_append(self.tokenizer.token_ids(), self.tokenizer.end_id())
            encoded = docs.select("doc_id", doc_hash, ids.alias("ids")).withColumn(
                "length", F.size("ids")
            )
        else:
            encoded = docs.select(
                "doc_id", doc_hash, (self.tokenizer.token_count() + 1).alias("length")
            )
        starts = F.sequence(
            F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(self.max_length)
        )
        return encoded.withColumn("first_token", F.explode(starts)).select(
            "doc_id",
            first_token,
            F.least(F.col("length") - first_token, F.lit(self.max_length)).alias(
                "n_tokens"
            ),
            F.xxhash64("identity", first_token).alias("draw"),
            *(
                [
                    F.slice("ids", first_token.cast("int") + 1, self.max_length).alias(
                        "token_ids"
                    )
                ]
                if with_tokens
                else []
            ),
        )


def _assign_bucket_positions(
    sequences: DataFrame, n_sequences: int, n_buckets: int
) -> DataFrame:
    """Add each sequence's ``position`` within its bucket, ordered by the ``draw`` hash.

    Buckets can be heavily skewed. The hash is uniform, so its leading bits split a bucket into balanced shards, which
    are ranked independently and then offset by the sizes of the preceding shards. Only duplicate documents can skew a
    shard. They are interchangeable, so range-partitioning them by materialized ``row`` ID does not change the result.
    """
    shard_bits = (
        _SHARDS_PER_TASK
        * Limits.of(sequences.sparkSession).tasks_for(n_sequences // n_buckets)
    ).bit_length()
    sharded = sequences.withColumn("shard", F.shiftright("draw", 64 - shard_bits))
    preceding_shards = (
        Window.partitionBy("bucket")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_sizes = sharded.groupBy("bucket", "shard").count()
    offsets = shard_sizes.select(
        "bucket",
        "shard",
        F.zeroifnull(F.sum("count").over(preceding_shards)).alias("offset"),
    )
    order_by = ["draw", "doc_id", "first_token", "row"]
    ranked = add_running_totals(
        sharded.withColumn("one", F.lit(1)),
        ["bucket", "shard"],
        order_by,
        {"in_shard": "one"},
    )
    joined = skew_join(
        ranked, offsets, ["bucket", "shard"], table_rows=n_buckets << shard_bits
    )
    return joined.withColumn("position", F.col("offset") + F.col("in_shard") - 1)
