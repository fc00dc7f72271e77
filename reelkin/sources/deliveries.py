"""Raw CSV deliveries stored as one row per line: ``file_name``, ``line_no`` (1-based) and ``raw_line``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.settings import Limits
from reelkin.sources.schemas import CSV_HEADERS

_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_THREE_FIELDS = rf"\A{_FIELD},{_FIELD},{_FIELD}\z"


def _has_text() -> Column:
    return F.col("raw_line").rlike(r"[^\x00-\x20]")


def _assign_parts(lines: DataFrame) -> DataFrame:
    part = F.floor((F.col("line_no") - 1) / Limits.of(lines.sparkSession).rows_per_task)
    return lines.select("file_name", part.alias("part"), "line_no", "raw_line")


def build_part_headers(lines: DataFrame, dataset: str) -> DataFrame:
    """Build the header lines that ``write_partitioned_csv`` adds to parts lacking the source file's header."""
    parts = _assign_parts(lines).groupBy("file_name", "part")
    headerless = parts.agg(
        F.bool_or((F.col("line_no") == 1) & _has_text()).alias("headed")
    ).filter(~F.col("headed"))
    return headerless.select(
        "file_name",
        "part",
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(CSV_HEADERS[dataset]).alias("raw_line"),
    )


def write_partitioned_csv(lines: DataFrame, dataset: str, folder: str) -> None:
    """Write the lines, in order, as UTF-8 CSV files under ``<folder>/file_name=<name>/part=<n>/``.

    Large files are split into parts, each with its own header, so no single task has to write the whole file.
    """
    (
        _assign_parts(lines)
        .unionByName(build_part_headers(lines, dataset))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.col("line_no").asc_nulls_first())
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse movie CSV lines for catalog updates, skipping headers and blank lines.

    Adds ``movie_id``, ``title``, ``genres`` and ``fault``, an error code that is null for valid lines.
    """
    line = F.col("raw_line")

    def get_field(position: int) -> Column:
        unquoted = F.regexp_replace(
            F.regexp_extract(line, _THREE_FIELDS, position), r'\A"|"\z', ""
        )
        return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))

    parse_error = (
        F.when(~line.rlike(_VALID_CSV_LINE), "broken_quoting")
        .when(~line.rlike(_THREE_FIELDS), "wrong_field_count")
        .when(F.col("movie_id").isNull(), "bad_movie_id")
    )
    movie_id = F.when(
        get_field(1).rlike(r"\A[+-]?[0-9]+\z"), get_field(1).try_cast("bigint")
    )
    return (
        lines.filter((F.col("line_no") != 1) & _has_text())
        .withColumns(
            {"movie_id": movie_id, "title": get_field(2), "genres": get_field(3)}
        )
        .withColumn("fault", parse_error)
    )
