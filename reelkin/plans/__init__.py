"""Predefined queries that take ``(spark, folder)`` and run on a folder of Parquet tables with the study's settings.

Each query that can be expressed in SQL has a matching ``<QUERY>_SQL`` constant, written for DuckDB over views of the
same tables. It documents what the Spark job computes and serves as the reference implementation in tests.
"""

__all__ = [
    "activity",
    "baselines",
    "catalog",
    "factors",
    "ingest",
    "neighborhoods",
    "pairs",
    "served",
    "splits",
    "twins",
]
