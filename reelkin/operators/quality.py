"""Data quality checks that validate stored data against its documented format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.values import VALID_RATINGS, all_not_null
from reelkin.operators.skew import skew_join
from reelkin.settings import MIN_REGULAR_RATINGS
from reelkin.sources.schemas import RATING_COLUMNS

OK = "ok"


def with_verdicts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's first failed validation check, or ``ok``."""
    catalog = movies.select("movie_id", F.lit(True).alias("in_catalog"))
    verdict = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("movie_id").isNull(), "missing_movie")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(F.col("ts").isNull(), "missing_time")
        .when(~F.col("rating").isin(VALID_RATINGS), "off_scale")
        .when(F.col("in_catalog").isNull(), "unknown_movie")
        .otherwise(OK)
    )
    return skew_join(ratings, catalog, "movie_id", "left").select(
        *RATING_COLUMNS, verdict.alias("verdict")
    )


def _count_rows_per_table(key: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per ``key`` value, including null, with a row count column for each table."""
    unioned = reduce(
        DataFrame.union,
        (df.select(key, F.lit(name).alias("table")) for name, df in tables.items()),
    )
    return unioned.groupBy(key).agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )


def _aggregate_measures(df: DataFrame, **measures: Column) -> DataFrame:
    totals = df.agg(
        *(F.zeroifnull(agg_expr).alias(name) for name, agg_expr in measures.items())
    )
    return totals.unpivot([], list(measures), "measure", "n")


def audit_integrity(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Count rows and integrity violations, such as orphaned ids, users with under 20 ratings and unused movies."""
    tables = {"ratings": ratings, "tags": tags, "movies": movies, "links": links}
    has_ratings, has_tags, in_catalog, has_links = (F.col(name) > 0 for name in tables)
    is_unknown = F.col("movie_id").isNotNull() & ~in_catalog
    movie_stats = _aggregate_measures(
        _count_rows_per_table("movie_id", tables),
        **{name: F.sum(name) for name in tables},
        rated_unknown=F.count_if(has_ratings & is_unknown),
        tagged_unknown=F.count_if(has_tags & is_unknown),
        linked_unknown=F.count_if(has_links & is_unknown),
        movies_unused=F.count_if(in_catalog & ~has_ratings & ~has_tags),
        movies_unlinked=F.count_if(in_catalog & ~has_links),
    )
    user_stats = _aggregate_measures(
        _count_rows_per_table("user_id", {"ratings": ratings, "tags": tags}).filter(
            F.col("user_id").isNotNull()
        ),
        users=F.count_if(has_ratings),
        users_under_20=F.count_if(
            has_ratings & (F.col("ratings") < MIN_REGULAR_RATINGS)
        ),
        taggers_without_ratings=F.count_if(~has_ratings),
    )
    duplicate_stats = _aggregate_measures(
        ratings.filter(all_not_null("user_id", "movie_id"))
        .groupBy("user_id", "movie_id")
        .count(),
        repeated_keys=F.count_if(F.col("count") > 1),
    )
    return movie_stats.union(user_stats).union(duplicate_stats)
