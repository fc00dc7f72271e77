"""Input helpers and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.splits import split_at_random, split_by_time
from reelkin.sources.deliveries import write_partitioned_csv
from reelkin.sources.schemas import LINE_TABLES
from reelkin.sources.scratch import scratch_path
from reelkin.sources.split_folders import write_splits
from reelkin.sources.tables import read_table


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_by_time(load_ratings(spark, folder))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_at_random(load_ratings(spark, folder))


def write_temp_splits(splits_df: DataFrame) -> str:
    """Write the splits to scratch folders in the layout the evaluation jobs expect, and return the parent path."""
    splits_folder = scratch_path(splits_df.sparkSession, "splits")
    write_splits(splits_df, splits_folder, train_files=None, compact=True)
    return splits_folder


def stage_raw_csv(spark: SparkSession, folder: str, dataset: str) -> str:
    """Stage a dataset's raw lines as CSV files in a scratch folder and return its path."""
    csv_folder = f"{scratch_path(spark, 'delivery')}/{dataset}.csv"
    write_partitioned_csv(
        read_table(spark, folder, LINE_TABLES[dataset]), dataset, csv_folder
    )
    return csv_folder


# Defines the ``numbered`` and ``labeled`` CTEs: a chronological 80/10/10 split of each active user's ratings.
TIME_SPLIT_CTES = """
numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST
           ) AS position,
           count(*) OVER (PARTITION BY user_id) AS n_rows
    FROM ratings WHERE user_id IS NOT NULL
),
labeled AS (
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN position <= (8 * n_rows + 9) // 10 THEN 'train'
                WHEN position <= (9 * n_rows + 9) // 10 THEN 'val'
                ELSE 'test' END AS split
    FROM numbered WHERE n_rows >= 500
)"""

# Defines the ``records`` CTE, which parses each non-blank, non-header line of the {lines} table into ``fields``.
CSV_RECORDS_CTE = """
records AS (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS fields,
           list_transform(
               fields, lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END
           ) AS numbers
    FROM {lines} WHERE line_no <> 1 AND regexp_matches(raw_line, '\\S')
)"""

# Parses the pipe-delimited string {genres} into a list.
GENRE_LIST_EXPR = """CASE WHEN {genres} = '(no genres listed)' THEN []
            ELSE list_filter(string_split({genres}, '|'), lambda genre: genre <> '') END"""

# Defines the ``scored`` CTE. Requires ``found``: one row per list with ``k``, ``n_true`` and ``hits`` (ascending ranks).
LIST_METRICS_CTE = """
scored AS (
    SELECT * EXCLUDE (hits),
           len(hits) AS n_hits,
           len(hits) / nullif(k, 0) AS precision_at_k,
           coalesce(list_sum(list_transform(hits, lambda r, j: j / r)), 0) / nullif(least(n_true, k), 0) AS ap_at_k,
           coalesce(list_sum(list_transform(hits, lambda r: 1 / log2(r + 1))), 0)
               / list_sum(list_transform(range(least(n_true, k)), lambda r: 1 / log2(r + 2))) AS ndcg_at_k
    FROM found
)"""

MEAN_METRICS_EXPRS = "avg(precision_at_k) AS precision_at_k, avg(ap_at_k) AS map_at_k, avg(ndcg_at_k) AS ndcg_at_k"

HIT_RANKS_EXPR = "list_sort(list_filter(list(rank), lambda r: r IS NOT NULL))"
