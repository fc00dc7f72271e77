"""Dataset storage sizes, computed from file listings without reading file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_size(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of ``n_files`` (logical), ``n_parts`` (physical) and ``bytes``, excluding markers and checksums."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    logical_path = F.regexp_replace(
        "path", r"(/file_name=[^/]+)/part=[^/]+/[^/]+\z", "$1"
    )
    return files.agg(
        F.count_distinct(logical_path).alias("n_files"),
        F.count("*").alias("n_parts"),
        F.zeroifnull(F.sum("length")).alias("bytes"),
    )
