"""Similarity queries for analyst-supplied user pairs, with random pairs as a control group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import pairs
from reelkin.operators.activity import active_users, distinct_users
from reelkin.operators.pairs import PAIR, PairComparison
from reelkin.plans.shared import load_ratings
from reelkin.settings import MIN_HEAVY_RATINGS
from reelkin.sources.csv_files import read_inferred_csv, write_csv
from reelkin.sources.scratch import scratch_path
from reelkin.sources.tables import read_table

# Defines the ``shared`` and ``measured`` CTEs. Requires ``pairs`` to hold distinct rows with ``user_1 < user_2``.
PAIR_METRICS_CTES = """
cells AS (
    SELECT user_id, movie_id, avg(rating) FILTER (isfinite(rating)) AS rating
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id
),
sizes AS (SELECT user_id, count(*) AS n FROM cells GROUP BY user_id),
shared AS (
    SELECT user_1, user_2, a.movie_id, a.rating AS rating_1, b.rating AS rating_2
    FROM pairs JOIN cells a ON a.user_id = user_1 JOIN cells b ON b.user_id = user_2 AND b.movie_id = a.movie_id
),
overlap AS (SELECT user_1, user_2, count(*) AS n FROM shared GROUP BY user_1, user_2),
agreement AS (
    SELECT user_1, user_2, count(*) AS n,
           CASE WHEN count(DISTINCT rating_1) > 1 AND count(DISTINCT rating_2) > 1
                THEN corr(rating_1, rating_2) END AS r
    FROM shared WHERE rating_1 IS NOT NULL AND rating_2 IS NOT NULL GROUP BY user_1, user_2
),
measured AS (
    SELECT user_1, user_2,
           coalesce(a.n, 0) AS n_movies_1, coalesce(b.n, 0) AS n_movies_2, coalesce(overlap.n, 0) AS common_count,
           common_count / nullif(n_movies_1 + n_movies_2 - common_count, 0) AS jaccard,
           coalesce(agreement.n, 0) AS n_shared,
           CASE WHEN abs(r) <= 1e-9 THEN 0 ELSE r END AS pearson
    FROM pairs LEFT JOIN overlap USING (user_1, user_2) LEFT JOIN agreement USING (user_1, user_2)
    LEFT JOIN sizes a ON a.user_id = user_1 LEFT JOIN sizes b ON b.user_id = user_2
)"""

_MEAN_CORRELATION_EXPRS = (
    "count(*) AS n_pairs, count(pearson) AS n_defined, avg(pearson) AS avg_correlation"
)


def _read_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_pairs")


def _build_pair_comparison(spark: SparkSession, folder: str) -> PairComparison:
    return PairComparison(_read_user_pairs(spark, folder), load_ratings(spark, folder))


def canonical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the input pairs to ``user_1 < user_2`` and deduplicate them."""
    return pairs.canonicalize_pairs(_read_user_pairs(spark, folder))


CANONICAL_PAIRS_SQL = """
SELECT DISTINCT least(user_1, user_2) AS user_1, greatest(user_1, user_2) AS user_2
FROM user_pairs WHERE user_1 <> user_2
"""

_USER_PAIR_METRICS_CTES = f"pairs AS ({CANONICAL_PAIRS_SQL}),{PAIR_METRICS_CTES}"


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the canonical pairs to CSV with a header and read back the result."""
    path = scratch_path(spark, "pairs")
    write_csv(canonical_pairs(spark, folder), path)
    return read_inferred_csv(spark, path, "user_1 bigint, user_2 bigint")


CSV_SINK_SQL = CANONICAL_PAIRS_SQL


def pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the movie set sizes, intersection size and exact Jaccard similarity of each input pair."""
    return _build_pair_comparison(spark, folder).measures().drop("n_shared", "pearson")


PAIR_OVERLAP_SQL = (
    f"WITH {_USER_PAIR_METRICS_CTES} SELECT * EXCLUDE (n_shared, pearson) FROM measured"
)


def jaccard_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Jaccard similarity of input pairs with at least one movie in common."""
    return (
        _build_pair_comparison(spark, folder)
        .measures()
        .filter("common_count > 0")
        .select(*PAIR, "jaccard")
    )


JACCARD_SIMILARITY_SQL = f"WITH {_USER_PAIR_METRICS_CTES} SELECT user_1, user_2, jaccard FROM measured WHERE common_count > 0"


def pair_jaccard_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each input pair's Jaccard similarity from a sketch of at most 512 values per user."""
    return _build_pair_comparison(spark, folder).jaccard_estimates()


def pair_co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return both users' ratings for each input pair's co-rated movies."""
    return _build_pair_comparison(spark, folder).co_ratings()


PAIR_CO_RATINGS_SQL = f"""
WITH {_USER_PAIR_METRICS_CTES} SELECT * FROM shared WHERE rating_1 IS NOT NULL AND rating_2 IS NOT NULL
"""


def pair_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each input pair's Pearson correlation over its co-rated movies."""
    return (
        _build_pair_comparison(spark, folder)
        .measures()
        .select(*PAIR, "n_shared", "pearson")
    )


PAIR_PEARSON_SQL = f"WITH {_USER_PAIR_METRICS_CTES} SELECT user_1, user_2, n_shared, pearson FROM measured"


def mean_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean Pearson correlation across all input pairs."""
    return pairs.mean_correlation(_build_pair_comparison(spark, folder).measures())


MEAN_PEARSON_SQL = (
    f"WITH {_USER_PAIR_METRICS_CTES} SELECT {_MEAN_CORRELATION_EXPRS} FROM measured"
)


def cohort_mean_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean Pearson correlation for each ``pair_type``."""
    correlations = pairs.cohort_correlations(
        _read_user_pairs(spark, folder), load_ratings(spark, folder)
    )
    return pairs.mean_correlation(correlations, "pair_type")


COHORT_MEAN_CORRELATION_SQL = f"""
WITH {_USER_PAIR_METRICS_CTES},
cohorts AS (
    SELECT DISTINCT pair_type, least(user_1, user_2) AS user_1, greatest(user_1, user_2) AS user_2
    FROM user_pairs WHERE user_1 <> user_2 AND pair_type IS NOT NULL
)
SELECT pair_type, {_MEAN_CORRELATION_EXPRS} FROM cohorts JOIN measured USING (user_1, user_2) GROUP BY pair_type
"""


def correlation_by_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean Pearson correlation of the input pairs per Jaccard similarity bucket of width 0.1."""
    return pairs.correlation_by_overlap(
        _read_user_pairs(spark, folder), load_ratings(spark, folder)
    )


CORRELATION_BY_OVERLAP_SQL = f"""
WITH {_USER_PAIR_METRICS_CTES}
SELECT least(10 * common_count // greatest(n_movies_1 + n_movies_2 - common_count, 1), 9)::INTEGER AS band,
       {_MEAN_CORRELATION_EXPRS}
FROM measured GROUP BY band
"""


def random_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible control sample of 100 pairs uniformly from all users."""
    return pairs.sample_random_pairs(distinct_users(load_ratings(spark, folder)))


def random_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 100 control pairs of heavy raters, matching the activity level of the similar-user (twin) pairs."""
    return pairs.sample_random_pairs(
        active_users(load_ratings(spark, folder), MIN_HEAVY_RATINGS).select("user_id")
    )
