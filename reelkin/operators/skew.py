"""Skew-aware joins and window operations that stay parallel when one key holds a large share of the rows.

Each operator profiles its input first and uses the standard plan when there are no hot keys.
The standard and skew-aware plans return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.settings import MAX_TASKS, SEED, Limits
from reelkin.sources.scratch import materialize

# Approximate size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64

_MAX_COPIES_PER_ROW = 65_536
_SALTS_PER_TASK = 4
_COUNTERS_PER_TASK = 1000
_ALWAYS_BROADCAST_KEYS = 100


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, identified by hash so that null keys are handled too.

    A key is hot if it exceeds ``rows_per_task`` rows. It is also hot if it exceeds a tenth of that and holds over a
    fifth of all rows, since its task would be a straggler. ``total_rows`` and ``other_rows`` are the estimated row
    counts of the hot and non-hot keys.
    """

    key_hash: Column
    sizes: DataFrame
    n_keys: int
    total_rows: int
    other_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> HotKeys:
        """Detect hot keys from a random sample, with minimal shuffle. The estimates affect only the choice of plan."""
        rows_per_task = Limits.of(rows.sparkSession).rows_per_task
        sample_interval = math.ceil(rows_per_task / _COUNTERS_PER_TASK)
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        size = F.col("_size")
        candidates = (
            rows.select(
                key_hash.alias("_hash"),
                (F.lit(1) if weight is None else weight).alias("weight"),
            )
            .filter(F.rand(SEED) * sample_interval < F.col("weight"))
            .rollup("_hash")
            .agg(F.sum(F.greatest("weight", F.lit(sample_interval))).alias("_size"))
            .filter(size > rows_per_task / 10)
        )
        collected = candidates.limit(_max_broadcast_keys(rows) + 1).toArrow()
        if len(collected) > _max_broadcast_keys(rows):
            sizes = materialize(candidates.filter(size > rows_per_task))
            key_size = F.when(F.col("_hash").isNotNull(), size)
            n_keys, n_hot_rows, total = (
                sizes.agg(F.count("_hash"), F.sum(key_size), F.max(size))
                .fillna(0)
                .first()
            )
            return cls(key_hash, sizes.dropna(), n_keys, n_hot_rows, total - n_hot_rows)
        total = pc.max(collected["_size"]).as_py() or 0
        hot_keys = collected.drop_null().filter(
            pc.field("_size") > min(rows_per_task, total / 5)
        )
        n_hot_rows = pc.sum(hot_keys["_size"]).as_py() or 0
        return cls(
            key_hash,
            rows.sparkSession.createDataFrame(hot_keys),
            len(hot_keys),
            n_hot_rows,
            total - n_hot_rows,
        )

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows with non-hot keys."""
        return (
            self._with_sizes(rows).filter(F.col("_size").isNull()).drop("_size")
            if self.n_keys
            else rows
        )

    def dealt(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition the non-hot rows by key, using enough partitions to sort or aggregate without spilling."""
        return self.ordinary(rows).repartition(
            Limits.of(rows.sparkSession).tasks_for(self.other_rows), *keys
        )

    def crowded(self, rows: DataFrame, keep_size: bool = False) -> DataFrame:
        """Return the rows with hot keys, optionally including each key's estimated ``_size``."""
        hot_rows = self._with_sizes(rows).filter(F.col("_size").isNotNull())
        return hot_rows if keep_size else hot_rows.drop("_size")

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        """Left-join each hot key's estimated ``_size`` onto ``rows``.

        If there are too many keys to broadcast, only the largest are broadcast. The rest use a shuffle join, since
        each holds too small a share of the rows to skew it.
        """

        def join_sizes(df: DataFrame, sizes: DataFrame) -> DataFrame:
            return df.join(sizes, self.key_hash == F.col("_hash"), "left").drop("_hash")

        max_keys = _max_broadcast_keys(rows)
        if self.n_keys <= max_keys:
            return join_sizes(rows, F.broadcast(self.sizes))
        joined = join_sizes(
            rows,
            F.broadcast(
                self.sizes.filter(F.col("_size") >= self.total_rows / max_keys)
            ),
        )
        is_matched = F.col("_size").isNotNull()
        return joined.filter(is_matched).union(
            join_sizes(
                joined.filter(~is_matched).drop("_size"), disable_broadcast(self.sizes)
            )
        )


def _max_broadcast_keys(rows: DataFrame) -> int:
    return max(
        _ALWAYS_BROADCAST_KEYS,
        Limits.of(rows.sparkSession).broadcast_bytes // NARROW_ROW_BYTES,
    )


def fits_broadcast(
    table: DataFrame, n_rows: int, row_bytes: int = NARROW_ROW_BYTES
) -> bool:
    return n_rows * row_bytes <= Limits.of(table.sparkSession).broadcast_bytes


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the ratings.

    Spark decides whether to broadcast from file size, which underestimates the in-memory size of sorted ids.
    """
    return table.hint("merge")


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join skewed ``rows`` to a ``table`` with few rows per key, broadcasting it if it fits and salting otherwise.

    Unless ``table_rows`` gives an upper bound on its row count, the table is counted and so should be materialized.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(
        table, table.count() if table_rows is None else table_rows, row_bytes
    ):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``rows`` and replicates their ``table`` rows for each salt.

    ``weight`` is the number of matches per row, for joins whose fan-out is known and far above one.
    ``n_tasks`` sets the partition count for non-hot keys. By default Spark chooses it, as long as the session has
    enough shuffle partitions for their rows.
    """
    hot_keys = HotKeys.of(rows, keys, weight)
    limits = Limits.of(rows.sparkSession)
    if hot_keys.other_rows > limits.rows_per_task * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        n_tasks = n_tasks or limits.tasks_for(hot_keys.other_rows)
    left, right = (
        side.repartition(n_tasks, *keys) if n_tasks else side
        for side in (hot_keys.ordinary(rows), table)
    )
    non_hot_result = left.join(disable_broadcast(right), list(keys), how)
    if not hot_keys.n_keys:
        return non_hot_result

    tasks_per_key = F.ceil(
        F.col("_size") / min(limits.rows_per_task, hot_keys.total_rows / limits.cores)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        n_salts = _SALTS_PER_TASK * F.least(tasks_per_key, F.lit(MAX_TASKS)).cast("int")
        return (
            hot_keys.crowded(side, keep_size=True)
            .withColumn("_salts", n_salts)
            .drop("_size")
        )

    # Use a random salt, since a content-based one would send exact duplicates to the same partition. Materialize it
    # before the shuffle so that a retried task assigns its rows to the same partitions.
    salted = materialize(
        with_salt_count(rows)
        .withColumn("_salt", (F.rand() * F.col("_salts")).cast("int"))
        .drop("_salts")
    )
    replicated = (
        with_salt_count(table)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        .drop("_salts")
    )
    # An explicit partition count stops Spark from coalescing small partitions that have a high join fan-out.
    salted, replicated = (
        side.repartition(limits.tasks_for(hot_keys.total_rows), *keys, "_salt")
        for side in (salted, replicated)
    )
    return non_hot_result.unionByName(
        salted.join(disable_broadcast(replicated), [*keys, "_salt"], how).drop("_salt")
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``agg_fn(rows)``, handling hot keys separately. Every grouping in ``agg_fn`` must include ``keys``.

    Non-hot keys are shuffled once for all groupings. Hot keys are not repartitioned, so each grouping partially
    aggregates them before its shuffle. ``rows`` is scanned repeatedly and should be materialized.
    """
    hot_keys = HotKeys.of(rows, keys)
    non_hot_result = agg_fn(hot_keys.dealt(rows, keys))
    return (
        non_hot_result.unionByName(agg_fn(hot_keys.crowded(rows)))
        if hot_keys.n_keys
        else non_hot_result
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each ``{name: column}`` in ``totals``."""
    hot_keys = HotKeys.of(rows, keys)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_hot_result = hot_keys.ordinary(rows).withColumns(
        {name: F.sum(column).over(running_window) for name, column in totals.items()}
    )
    if not hot_keys.n_keys:
        return non_hot_result
    hot_result = _running_totals_by_range(
        hot_keys.crowded(rows), hot_keys, keys, order_by, totals
    )
    return non_hot_result.unionByName(hot_result.select(non_hot_result.columns))


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the key's row count ``n_rows``.

    ``order_by`` may reference the ``copy`` column, a row's 1-based index among its exact duplicates.
    """
    hot_keys = HotKeys.of(rows, keys)
    non_hot_result = add_row_numbers_by_window(
        hot_keys.dealt(rows, keys), keys, order_by
    )
    if not hot_keys.n_keys:
        return non_hot_result
    hot_rows = _number_duplicates(
        hot_keys.crowded(rows), hot_keys.total_rows
    ).withColumn("_one", F.lit(1))
    hot_result = _running_totals_by_range(
        hot_rows, hot_keys, keys, [*order_by, "copy"], {"position": "_one"}
    )
    return non_hot_result.unionByName(hot_result.select(non_hot_result.columns))


def add_row_numbers_by_window(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows like ``add_row_numbers``, for input that is already partitioned by key and has no hot keys."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicate_index = (
        F.row_number()
        .over(Window.partitionBy(rows.columns).orderBy(*keys))
        .cast("bigint")
    )
    position = F.row_number().over(ordered_window).cast("bigint")
    n_rows = F.count("*").over(key_window)
    return rows.withColumn("copy", duplicate_index).select(
        *rows.columns, position.alias("position"), n_rows.alias("n_rows")
    )


def _number_duplicates(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number exact duplicates without shuffling them to one task: count them, then explode them in bounded batches."""
    limits = Limits.of(rows.sparkSession)
    batch_size = min(_MAX_COPIES_PER_ROW, limits.rows_per_task)
    batch_start = F.col("_first")
    n_copies = F.col("_copies")
    counts = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    batches = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(batch_size)))
    )
    repartitioned = batches.filter(n_copies > batch_size).repartition(
        limits.tasks_for(n_rows), *rows.columns, batch_start
    )
    indices = F.sequence(batch_start, F.least(batch_start + (batch_size - 1), n_copies))
    return (
        batches.filter(n_copies <= batch_size)
        .unionByName(repartitioned)
        .select(*rows.columns, F.explode(indices).alias("copy"))
    )


def _running_totals_by_range(
    rows: DataFrame,
    hot_keys: HotKeys,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute running totals and ``n_rows`` for hot keys.

    Sums within each range partition, then adds the totals of the preceding partitions as an offset.
    """
    n_partitions = Limits.of(rows.sparkSession).tasks_for(hot_keys.total_rows)
    # Range boundaries are sampled, so materialize the partitions to keep them the same for both passes below.
    partitioned = materialize(
        rows.repartitionByRange(n_partitions, *keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_key", F.struct(*keys))

    key_window = Window.partitionBy("_key")
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_key", "_slice")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(column).alias(name) for name, column in totals.items()),
        )
        .withColumn("n_rows", F.sum("n_rows").over(key_window))
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in totals}
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range partitioning yields at most one offset row per partition plus one per hot key.
    offsets = (
        F.broadcast(offsets)
        if fits_broadcast(offsets, n_partitions + hot_keys.n_keys)
        else disable_broadcast(offsets)
    )
    joined = partitioned.join(offsets, ["_key", "_slice"]).drop("_key")
    return joined.withColumns(
        {
            name: F.col(name) + F.sum(column).over(running_window)
            for name, column in totals.items()
        }
    )
