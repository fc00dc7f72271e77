"""Helpers for reading and writing Parquet tables and creating small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.sources.files import require_input
from reelkin.sources.schemas import CSV_HEADERS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the predefined schema for table ``name``."""
    require_input(spark, path, f"the table {name}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` using the table's predefined schema."""
    return read_parquet(spark, table_path(folder, name), name)


def to_ratings_schema(
    df: DataFrame,
    user_col: str,
    movie_col: str,
    rating_col: str,
    ts_col: str | None = None,
) -> DataFrame:
    """Rename and cast the given columns to the ratings schema. Values that cannot be cast become null."""
    return df.select(
        F.col(user_col).try_cast("bigint").alias("user_id"),
        F.col(movie_col).try_cast("bigint").alias("movie_id"),
        F.col(rating_col).try_cast("double").alias("rating"),
        (F.col(ts_col) if ts_col else F.lit(None)).try_cast("bigint").alias("ts"),
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet ratings with either this library's column names or the CSV header's. The timestamp is optional."""
    require_input(spark, path, "the ratings")
    df = spark.read.parquet(path)
    column_names = (
        CSV_HEADERS["ratings"]
        if "userId" in df.columns
        else "user_id,movie_id,rating,ts"
    )
    user_col, movie_col, rating_col, ts_col = column_names.split(",")
    return to_ratings_schema(
        df, user_col, movie_col, rating_col, ts_col if ts_col in df.columns else None
    )


def write_parquet(df: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Overwrite ``path`` with Parquet (Zstandard if ``compact``, otherwise Snappy) and read it back."""
    df.write.parquet(
        path, mode="overwrite", compression="zstd" if compact else "snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
