"""Query plans for twins (users with the most similar sets of rated movies) and movies with similar audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.jobs.twins import (
    cohort_names,
    find_twins,
    find_twins_by_signatures,
    read_twins,
    write_signatures,
    validate_twins,
)
from reelkin.operators.pairs import PairComparison, mean_correlation
from reelkin.operators.similarity import neighbors, search, sets
from reelkin.operators.similarity.recall import recall_report
from reelkin.operators.similarity.signatures import min_hashes
from reelkin.operators.similarity.twins import TwinGraph
from reelkin.plans.pairs import PAIR_OVERLAP_SQL, pair_overlap
from reelkin.plans.shared import load_ratings
from reelkin.settings import MIN_ACTIVE_RATINGS, MIN_HEAVY_RATINGS, MIN_REGULAR_RATINGS
from reelkin.sources.csv_files import write_csv
from reelkin.sources.scratch import scratch_path
from reelkin.sources.tables import create_local_df, table_path

MAX_DISTANCE = 0.5

# CTEs: ``chosen`` (users with >= {min_ratings} ratings), ``members`` (their movies), ``alike`` (pairs, in both orders).
_SIMILAR_USERS_CTES = """
chosen AS (
    SELECT user_id, count(DISTINCT movie_id) AS size FROM ratings
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= {min_ratings}
),
members AS (
    SELECT DISTINCT user_id, size, movie_id FROM ratings JOIN chosen USING (user_id) WHERE movie_id IS NOT NULL
),
alike AS (
    SELECT a.user_id AS user_1, b.user_id AS user_2, count(*) AS common_count,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
)"""


def _sets(spark: SparkSession, folder: str, min_ratings: int) -> DataFrame:
    return sets.movie_sets(load_ratings(spark, folder), min_ratings)


def _write_twin_pairs(spark: SparkSession, folder: str) -> str:
    pairs_path = scratch_path(spark, "twins")
    find_twins(spark, table_path(folder, "ratings"), pairs_path)
    return pairs_path


def _run_twin_validation(
    spark: SparkSession, folder: str, control_min_ratings: int
) -> DataFrame:
    paths = (
        table_path(folder, "ratings"),
        _write_twin_pairs(spark, folder),
        scratch_path(spark, "comparison"),
    )
    return validate_twins(spark, *paths, control_min_ratings=control_min_ratings)


def user_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's distinct movie IDs in ascending order."""
    return _sets(spark, folder, 1)


USER_ITEM_SETS_SQL = """
SELECT user_id, list_sort(list_distinct(list(movie_id))) AS movies
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension of a vector indexed by movie ID."""
    return sets.movie_dimension(load_ratings(spark, folder))


ITEM_DIMENSION_SQL = "SELECT max(movie_id) + 1 AS dimension FROM ratings"


def user_movie_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each heavy rater's movies as a set and a binary sparse vector."""
    return sets.sparse_vectors(load_ratings(spark, folder), MIN_HEAVY_RATINGS)


USER_MOVIE_VECTORS_SQL = f"""
SELECT user_id, ({ITEM_DIMENSION_SQL}) AS dimension, movies, list_transform(movies, lambda m: 1::DOUBLE) AS weights
FROM ({USER_ITEM_SETS_SQL} HAVING count(*) >= 2500)
"""


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's binary sparse vector as a ``features`` struct of size, indices and values."""
    fields = (
        F.col("dimension").alias("size"),
        F.col("movies").alias("indices"),
        F.col("weights").alias("values"),
    )
    return sets.sparse_vectors(load_ratings(spark, folder)).select(
        "user_id", F.struct(*fields).alias("features")
    )


ITEM_VECTORS_SQL = f"""
SELECT user_id,
       {{'size': ({ITEM_DIMENSION_SQL}), 'indices': movies, 'values': list_transform(movies, lambda m: 1::DOUBLE)}}
           AS features
FROM ({USER_ITEM_SETS_SQL})
"""


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five MinHash values per user."""
    return min_hashes(load_ratings(spark, folder))


def lsh_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of regular raters with a Jaccard distance below 0.5. LSH may miss a few pairs."""
    return search.similarity_join(
        _sets(spark, folder, MIN_REGULAR_RATINGS), MAX_DISTANCE
    )


def twin_pairs_top(spark: SparkSession, folder: str) -> DataFrame:
    """Write the approximate top 100 most similar pairs of heavy raters to CSV and read them back."""
    return read_twins(spark, _write_twin_pairs(spark, folder))


def twin_search_from_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each heavy rater's stored signature, LSH candidates and twins among the top 100 pairs."""
    ratings_path = table_path(folder, "ratings")
    signatures_path = scratch_path(spark, "signatures")
    write_signatures(spark, ratings_path, signatures_path)
    return find_twins_by_signatures(
        spark, signatures_path, ratings_path, scratch_path(spark, "twins")
    ).per_user()


def top_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 100 most similar pairs among all regular raters using approximate search."""
    return search.find_top_pairs(_sets(spark, folder, MIN_REGULAR_RATINGS))


def twin_pairs_exact_top(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 100 most similar pairs of heavy raters using exact search."""
    return search.find_top_pairs(
        _sets(spark, folder, MIN_HEAVY_RATINGS), hash_tables=None
    )


TWIN_PAIRS_EXACT_TOP_SQL = f"""
WITH {_SIMILAR_USERS_CTES.format(min_ratings=2500)}
SELECT row_number() OVER (ORDER BY jaccard DESC, common_count DESC, user_1, user_2)::INTEGER AS rank, *
FROM alike WHERE user_1 < user_2 QUALIFY rank <= 100
"""


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Write the input pairs that share movies in the twin CSV format and read them back with schema inference."""
    path = scratch_path(spark, "pairs")
    write_csv(
        pair_overlap(spark, folder)
        .filter("common_count > 0")
        .drop("n_movies_1", "n_movies_2"),
        path,
    )
    return read_twins(spark, path)


CSV_SCAN_INFERRED_SQL = f"SELECT user_1, user_2, common_count, jaccard FROM ({PAIR_OVERLAP_SQL}) WHERE common_count > 0"


def co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return both users' ratings of each co-rated movie for the top 100 twin pairs."""
    return PairComparison(
        twin_pairs_top(spark, folder), load_ratings(spark, folder)
    ).co_ratings()


def twin_vs_random_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating correlation of each twin pair and 100 random pairs, plus the mean per cohort."""
    return _run_twin_validation(spark, folder, control_min_ratings=1).drop("n_shared")


def twin_vs_heavy_random_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rating correlations of twins and random pairs of heavy raters, who share about as many movies."""
    return _run_twin_validation(spark, folder, MIN_HEAVY_RATINGS)


def cohort_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per cohort (twin and random) with its mean correlation and pair counts."""
    means = mean_correlation(twin_vs_random_correlation(spark, folder), "pair_type")
    cohorts = create_local_df(spark, zip(cohort_names()), "pair_type string")
    return cohorts.join(means, "pair_type", "left").fillna(0, ["n_pairs", "n_defined"])


def lsh_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report twin recall and candidate counts for 5, 32 and 64 MinHash tables."""
    return recall_report(_sets(spark, folder, MIN_HEAVY_RATINGS))


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find each heavy rater's ten nearest neighbors among heavy raters."""
    nearest = neighbors.nearest_users(_sets(spark, folder, MIN_HEAVY_RATINGS))
    return nearest.select("user_id", "neighbor_id", "rank", "common_count", "jaccard")


NEAREST_USERS_SQL = f"""
WITH {_SIMILAR_USERS_CTES.format(min_ratings=2500)}
SELECT user_1 AS user_id, user_2 AS neighbor_id,
       row_number() OVER (PARTITION BY user_1 ORDER BY jaccard DESC, common_count DESC, user_2)::INTEGER AS rank,
       common_count, jaccard
FROM alike QUALIFY rank <= 10
"""


def twin_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment active users into connected components, linking users with near-duplicate movie sets."""
    return TwinGraph(_sets(spark, folder, MIN_ACTIVE_RATINGS)).segments()


_TWIN_EDGES_CTES = f"{_SIMILAR_USERS_CTES.format(min_ratings=500)},\ntwins AS (SELECT * FROM alike WHERE jaccard >= 0.7)"

TWIN_SEGMENTS_SQL = f"""
WITH RECURSIVE {_TWIN_EDGES_CTES},
reached(user_id, other) AS (
    SELECT user_id, user_id FROM chosen
    UNION SELECT user_id, user_2 FROM reached JOIN twins ON user_1 = other
)
SELECT user_id, min(other) AS segment_id, count(*) AS segment_size,
       (SELECT count(*) FROM twins WHERE user_1 = user_id) AS n_twins
FROM reached GROUP BY user_id
"""


def twin_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each active user up to 100 movies that their twins have rated and they have not."""
    return TwinGraph(_sets(spark, folder, MIN_ACTIVE_RATINGS)).recommendations()


TWIN_RECOMMENDATIONS_SQL = f"""
WITH {_TWIN_EDGES_CTES},
votes AS (
    SELECT user_1 AS user_id, movie_id, count(*) AS n_twins
    FROM twins JOIN members ON members.user_id = user_2 GROUP BY user_1, movie_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_twins DESC, movie_id)::INTEGER AS rank,
       movie_id, n_twins
FROM votes ANTI JOIN members USING (user_id, movie_id) QUALIFY rank <= 100
"""


def similar_movies_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Among movies with at least 20 raters, find each movie's ten nearest neighbors by audience overlap."""
    return neighbors.similar_movies(load_ratings(spark, folder))


SIMILAR_MOVIES_BY_AUDIENCE_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
    QUALIFY size >= 20
),
alike AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS common_count,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, common_count DESC, neighbor_id)::INTEGER AS rank,
       neighbor_id, common_count, jaccard
FROM alike QUALIFY rank <= 10
"""
