"""Default analysis parameters and the size limits that control partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 42
TOP_N = 100
NEIGHBORS = 10

# Minimum ratings per user to qualify as a regular rater, for the splits, and for the twin search, respectively.
MIN_REGULAR_RATINGS = 20
MIN_ACTIVE_RATINGS = 500
MIN_HEAVY_RATINGS = 2500

HASH_TABLES = 5
NEAR_DUPLICATE_SIMILARITY = 0.7
TRAIN_FILES = 200

MAX_TASKS = 100_000


@dataclass(frozen=True)
class Limits:
    """Size limits per task and per broadcast. They affect a job's execution plan, not its semantics."""

    rows_per_task: int
    broadcast_bytes: int
    sets_per_block: int
    vectors_per_block: int
    cores: int

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session's ``spark.reelkin.*`` settings."""

        def get_int_conf(name: str, default: int) -> int:
            return int(spark.conf.get(f"spark.reelkin.{name}", str(default)))

        return cls(
            rows_per_task=get_int_conf("rowsPerTask", 1_000_000),
            broadcast_bytes=get_int_conf("broadcastBytes", 64 << 20),
            sets_per_block=get_int_conf("setsPerBlock", 1024),
            vectors_per_block=get_int_conf("vectorsPerBlock", 32_768),
            cores=spark.sparkContext.defaultParallelism,
        )

    def tasks_for(self, n_rows: int) -> int:
        """Return a task count that uses every core and targets ``rows_per_task``, capped at ``MAX_TASKS``."""
        return min(MAX_TASKS, max(self.cores, math.ceil(n_rows / self.rows_per_task)))


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it."""
    existing_value = spark.conf.get(key, None)
    if existing_value is None:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if existing_value is None:
            spark.conf.unset(key)


def row_based_arrow_batching(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only, avoiding Spark's per-row byte size check. Intended for narrow rows."""
    return session_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1)
    )
