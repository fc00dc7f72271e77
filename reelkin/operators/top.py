"""Top-N ranking. ``order_by`` is a list of ascending sort keys; negate a numeric column to sort descending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_overall(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*rows.columns).alias("row")
    )
    top_entries = (
        rows.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    indexed = top_entries.select(F.posexplode("entries").alias("index", "entry"))
    return indexed.select((F.col("index") + 1).alias("rank"), "entry.row.*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    For n <= 1000, Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    other_columns = [name for name in rows.columns if name not in (*keys, "rank")]
    return (
        rows.withColumn("rank", rank)
        .filter(F.col("rank") <= n)
        .select(*keys, "rank", *other_columns)
    )
