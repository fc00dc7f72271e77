"""Per-user train, validation and test splits."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.values import DAY_SECONDS, all_not_null, is_finite
from reelkin.operators.activity import prune_light_users
from reelkin.operators.skew import (
    HotKeys,
    skew_join,
    add_row_numbers_by_window,
    add_row_numbers,
)
from reelkin.settings import MIN_ACTIVE_RATINGS, SEED
from reelkin.sources.schemas import RATING_COLUMNS
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df

HELD_OUT = ("val", "test")

_TIME_ORDER = ["ts", "movie_id", "rating"]

# Periods are days since the Unix epoch, clamped to [0, _MAX_DAY]. Null timestamps fall in period 0.
_MAX_DAY = 100_000


@dataclass(frozen=True)
class SplitRatios:
    """The fraction of each user's rows assigned to each split."""

    train: float = 0.8
    val: float = 0.1
    test: float = 0.1

    def __post_init__(self) -> None:
        ratios = astuple(self)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1, abs_tol=1e-6):
            raise ValueError(
                f"Split ratios must not be negative and must sum to 1, got {ratios}"
            )

    def label(self, position: Column, n_rows: Column) -> Column:
        """Return the split for the row at ``position``: train up to ceil(train * n_rows), then val, then test.

        Boundaries use integer arithmetic, because floating-point error shifts some of them (0.4 + 0.2 > 0.6).
        """
        train, val = (
            Fraction(ratio).limit_denominator(10**9) for ratio in (self.train, self.val)
        )

        def is_within(ratio: Fraction) -> Column:
            dtype = "bigint" if ratio.denominator <= 1000 else "decimal(19, 0)"
            return (position - 1).cast(dtype) * ratio.denominator < n_rows.cast(
                dtype
            ) * ratio.numerator

        return (
            F.when(is_within(train), "train")
            .when(is_within(train + val), "val")
            .otherwise("test")
        )


def _drop_null_users(ratings: DataFrame) -> DataFrame:
    return ratings.select(RATING_COLUMNS).filter(F.col("user_id").isNotNull())


def number_rows_by_time(ratings: DataFrame) -> DataFrame:
    """Number each user's rows by time, then movie, then rating, nulls first. Adds ``position`` and ``n_rows``."""
    return add_row_numbers(_drop_null_users(ratings), ["user_id"], _TIME_ORDER)


def number_rows_randomly(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Number each user's rows in a random order. Adds ``position`` and ``n_rows``.

    Rows are ordered by a hash of their content, so the order is deterministic across file layouts and task retries.
    The hash includes the ``copy`` index, so exact duplicates are ordered independently.
    """
    row_hash = F.xxhash64(F.lit(seed), *RATING_COLUMNS, "copy")
    return add_row_numbers(
        _drop_null_users(ratings), ["user_id"], [row_hash, *_TIME_ORDER]
    )


def position_fraction() -> Column:
    """Return the fraction of a user's rows that precede the current row, in [0, 1)."""
    return (F.col("position") - 1) / F.col("n_rows")


def assign_splits(
    numbered: DataFrame,
    ratios: SplitRatios = SplitRatios(),
    min_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Label numbered rows with their ``split``, dropping users with fewer than ``min_ratings`` rows."""
    split = ratios.label(F.col("position"), F.col("n_rows"))
    return numbered.filter(F.col("n_rows") >= min_ratings).select(
        *RATING_COLUMNS, split.alias("split")
    )


def split_by_time(
    ratings: DataFrame,
    ratios: SplitRatios = SplitRatios(),
    min_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Split each active user's rows chronologically, using the oldest for training."""
    rows = prune_light_users(_drop_null_users(ratings), min_ratings)
    hot_keys = HotKeys.of(rows, ["user_id"])
    numbered = add_row_numbers_by_window(
        hot_keys.dealt(rows, ["user_id"]), ["user_id"], _TIME_ORDER
    )
    non_hot_result = assign_splits(numbered, ratios, min_ratings)
    if not hot_keys.n_keys:
        return non_hot_result
    return non_hot_result.unionByName(
        _split_by_period(hot_keys.crowded(rows), hot_keys.n_keys, ratios, min_ratings)
    )


def _split_by_period(
    hot_rows: DataFrame, n_users: int, ratios: SplitRatios, min_ratings: int
) -> DataFrame:
    """Compute the time split for hot-key users without shuffling or sorting most of their rows.

    Per-period row counts identify the periods in which a user's val and test splits start. Only those need sorting.
    """
    period = F.least(
        F.greatest(F.floor(F.col("ts") / DAY_SECONDS), F.lit(0)), F.lit(_MAX_DAY)
    )
    user_window = Window.partitionBy("user_id")
    running_count = F.sum("count").over(user_window.orderBy("period"))
    total = F.sum("count").over(user_window)
    last_row_split = ratios.label(F.col("through"), F.col("total"))
    period_start = F.struct(
        "period", (F.col("through") - F.col("count")).alias("earlier")
    )
    boundaries = materialize(
        hot_rows.groupBy("user_id", period.alias("period"))
        .count()
        .withColumns({"through": running_count, "total": total})
        .filter(F.col("total") >= min_ratings)
        .groupBy("user_id", "total")
        .agg(
            F.min(F.when(last_row_split != "train", period_start)).alias("val"),
            F.min(F.when(last_row_split == "test", period_start)).alias("test"),
        )
    )

    val, test = F.col("val"), F.col("test")
    offset = F.when(period == val.period, val.earlier).when(
        period == test.period, test.earlier
    )
    joined = skew_join(hot_rows, boundaries, "user_id", table_rows=n_users)
    period_split = (
        F.when(period > test.period, "test")
        .when(period > val.period, "val")
        .otherwise("train")
    )
    non_boundary_rows = joined.filter(offset.isNull()).select(
        *RATING_COLUMNS, period_split.alias("split")
    )

    boundary_rows = joined.filter(offset.isNotNull()).select(
        *RATING_COLUMNS, offset.alias("earlier"), "total"
    )
    position_split = ratios.label(F.col("earlier") + F.col("position"), F.col("total"))
    numbered = add_row_numbers(boundary_rows, ["user_id", "earlier"], _TIME_ORDER)
    return non_boundary_rows.unionByName(
        numbered.select(*RATING_COLUMNS, position_split.alias("split"))
    )


def split_at_random(
    ratings: DataFrame,
    ratios: SplitRatios = SplitRatios(),
    min_ratings: int = MIN_ACTIVE_RATINGS,
    seed: int = SEED,
) -> DataFrame:
    """Split each active user's rows randomly, with the same split sizes as ``split_by_time``."""
    return assign_splits(
        number_rows_randomly(prune_light_users(ratings, min_ratings), seed),
        ratios,
        min_ratings,
    )


def select_split(labeled: DataFrame, split: str) -> DataFrame:
    return labeled.filter(F.col("split") == split).drop("split")


def held_out(labeled: DataFrame) -> DataFrame:
    return labeled.filter(F.col("split").isin(*HELD_OUT))


def held_out_split_names(spark: SparkSession) -> DataFrame:
    """Return one row per held-out ``split``, so that reports can include empty splits."""
    return create_local_df(spark, zip(HELD_OUT), "split string")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows valid for training or evaluating a rating model: non-null user and movie ids and a finite rating."""
    return ratings.filter(all_not_null("user_id", "movie_id") & is_finite("rating"))


def split_summary(labeled: DataFrame) -> DataFrame:
    """Count the rows and distinct users in each split."""
    return labeled.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
