"""Test that skew-aware operators match standard Spark results and distribute hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkin.operators.skew import (
    HotKeys,
    skew_join,
    add_row_numbers,
    add_running_totals,
    salted_join,
)
from tests.support import assert_same_rows, session_settings

N_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 6 != 1, F.col("id") % 200)
    return spark.range(N_ROWS).select(
        key.alias("key"), F.when(key == 1, 5).otherwise(F.col("id") % 97).alias("value")
    )


def max_partition_rows(df):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(df.sparkSession, settings):
        return max(df.select("*").rdd.glom().map(len).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, tight_limits, how):
    lookup_df = spark.range(240).select(
        (F.col("id") % 120).alias("key"), F.col("id").alias("found")
    )
    assert_same_rows(
        skew_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed, tight_limits):
    assert (
        max_partition_rows(skew_join(skewed, spark.range(200).toDF("key"), "key"))
        < N_ROWS / 5
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_salted_join_distributes_many_hot_keys_across_partitions(
    spark, broadcast_bytes
):
    df = spark.range(45_000).select(
        F.when(F.col("id") < 36_000, F.col("id") % 1200).otherwise(-1).alias("key")
    )
    df = df.union(spark.range(2000, 2100))
    lookup_df = spark.range(-1, 2050).toDF("key")
    with session_settings(
        spark,
        {
            "spark.reelkin.rowsPerTask": 29,
            "spark.reelkin.broadcastBytes": broadcast_bytes,
        },
    ):
        hot_keys = HotKeys.of(df, ["key"])
        assert (
            hot_keys.n_keys,
            hot_keys.crowded(df).count(),
            hot_keys.ordinary(df).count(),
        ) == (1201, 45_000, 100)
        with mock.patch("reelkin.settings.MAX_TASKS", 16):
            joined_df = salted_join(df, lookup_df, ["key"])
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task").alias("n"))
    )
    assert Counter(n > 1 for _, n in partition_counts_df.collect()) == {
        True: 1201,
        False: 50,
    }


def test_skew_join_matches_int_and_bigint_keys(spark, skewed, tight_limits):
    lookup_df = spark.range(200).select(F.col("id").cast("int").alias("key"))
    assert (
        skew_join(skewed, lookup_df, "key").count()
        == skewed.join(lookup_df, "key").count()
    )


def test_hot_key_row_numbers_match_window_function(skewed, tight_limits):
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.row_number().over(key_window.orderBy("value")),
        F.count("*").over(key_window),
    )
    numbered_df = add_row_numbers(skewed, ["key"], ["value"])
    assert_same_rows(numbered_df, expected_df)
    assert max_partition_rows(numbered_df) < N_ROWS / 5


def test_hot_key_running_totals_match_window_function(skewed, tight_limits):
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("value"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = add_running_totals(
        skewed, ["key"], [F.desc("value")], {"total": "value"}
    )
    assert_same_rows(
        totals_df, skewed.select("*", F.sum("value").over(cumulative_window))
    )
