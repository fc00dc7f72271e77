"""Batch reads, streaming reads and writes of UTF-8 CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from reelkin.functions.text import parse_genres
from reelkin.settings import Limits
from reelkin.sources.files import StoredPath, require_input
from reelkin.sources.schemas import CSV_HEADERS, TABLE_SCHEMAS

# Embedded quotes are escaped by doubling, so backslashes are literal.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
_READ_OPTIONS = {**_CSV_OPTIONS, "mode": "PERMISSIVE", "recursiveFileLookup": True}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def _read_with_schema(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dataset: str,
) -> DataFrame:
    """Read with the CSV header names, then rename, so Spark only warns about real header mismatches.

    Output of ``write_partitioned_csv`` is LF-delimited and CR is treated as data. Other files may use either.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[dataset])
    fields = [
        StructField(name, field.dataType)
        for name, field in zip(CSV_HEADERS[dataset].split(","), schema)
    ]
    line_options = (
        {"lineSep": "\n"} if StoredPath(spark, f"{path}/file_name=*").matches() else {}
    )
    return (
        reader.schema(StructType(fields))
        .options(**_READ_OPTIONS, **line_options)
        .csv(path)
        .toDF(*schema.names)
    )


def read_csv(spark: SparkSession, path: str, dataset: str = "ratings") -> DataFrame:
    """Read a dataset's CSV files with its fixed schema, one row per non-blank line after the header.

    Fields map to columns by position. Missing, empty or unparsable fields become null without affecting the others.
    Movie genres are parsed into an array.
    """
    df = _read_with_schema(spark, spark.read, path, dataset)
    return (
        df.withColumn("genres", parse_genres(F.col("genres")))
        if dataset == "movies"
        else df
    )


def read_ratings_csv_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream ratings files from ``folder``, parsing them like ``read_csv`` and adding the source ``file_name``."""
    require_input(spark, folder, "the folder of ratings CSV files")
    df = _read_with_schema(
        spark,
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        folder,
        "ratings",
    )
    return df.select(
        _source_file_name(_unescape(F.col("_metadata.file_path"))).alias("file_name"),
        "*",
    )


def read_inferred_csv(
    spark: SparkSession, path: str, target_schema: str | None = None
) -> DataFrame:
    """Read a result CSV, taking column names from the header and inferring types.

    Inferred types depend on the data, so pass ``target_schema`` to select columns and cast them to fixed types.
    """
    df = spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path)
    if target_schema is None:
        return df
    return df.select(
        [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(target_schema)
        ]
    )


def write_csv(df: DataFrame, path: str, compact: bool = False) -> None:
    """Write CSV files with headers, overwriting ``path``. Nulls are written as empty fields.

    With ``compact``, files are gzipped. Gzip is not splittable, so the number of rows per file is capped.
    """
    writer = df.write.options(**_WRITE_OPTIONS)
    if compact:
        writer = writer.options(
            **_GZIP_OPTIONS, maxRecordsPerFile=Limits.of(df.sparkSession).rows_per_task
        )
    writer.csv(path, mode="overwrite")


def _source_file_name(path: Column) -> Column:
    """Return the source file name: the ``file_name=`` partition value if present, otherwise the base name."""
    partition_value = F.nullif(
        F.regexp_extract(path, r"/file_name=([^/]+)/part=[^/]+/[^/]+\z", 1), F.lit("")
    )
    return F.coalesce(_unescape(partition_value), F.substring_index(path, "/", -1))


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
