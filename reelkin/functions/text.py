"""Parse and normalize movie titles, genres and tags."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog's placeholder for an empty genre list.
NO_GENRES = "(no genres listed)"


def parse_genres(genres: Column) -> Column:
    """Split a pipe-delimited genre string, preserving order and dropping empty entries. Returns null for null input."""
    cleaned = F.when(genres == NO_GENRES, "").otherwise(genres)
    return F.array_remove(F.split(cleaned, r"\|"), "")


def extract_release_year(title: Column) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if there is none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def normalize_tag(tag: Column) -> Column:
    """Lowercase a tag, apply Unicode NFC normalization, and collapse and trim whitespace."""

    @F.pandas_udf("string")
    def lower_and_normalize(texts: pd.Series) -> pd.Series:
        return texts.str.lower().str.normalize("NFC")

    # Spark has no built-in NFC normalization, so use a Python UDF, but only for non-ASCII tags.
    non_ascii_tag = F.when(F.octet_length(tag) > F.length(tag), tag)
    normalized = F.coalesce(lower_and_normalize(non_ascii_tag), F.lower(tag))
    return F.trim(F.regexp_replace(normalized, r"[ \t\r\n]+", " "))
