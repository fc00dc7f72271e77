"""Intermediate tables kept on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelkin.settings import session_default
from reelkin.sources.files import StoredPath
from reelkin.sources.tables import write_parquet

# Stored as a Spark local property so threads started by a job inherit its scope.
_SCOPE_KEY = "reelkin.scratch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without it."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write"
    )


def _get_run_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    if cache_key not in _run_folders:
        folder = f"{cache_key[1].rstrip('/')}/reelkin-{uuid.uuid4().hex}"
        StoredPath(spark, folder).make_temporary_folder()
        _run_folders.setdefault(cache_key, folder)
    return _run_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or _get_run_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in long-running jobs."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    folder = scratch_path(spark, "scope")
    sc.setLocalProperty(_SCOPE_KEY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        StoredPath(spark, folder).remove()


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` to a scratch table, truncating lineage and giving the optimizer accurate size statistics."""
    return write_parquet(rows, scratch_path(rows.sparkSession, "table"), compact)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query in the block, unless the session explicitly disables it."""
    return session_default(spark, _SHUFFLE_CLEANUP_KEY, "true")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], compact: bool = False
) -> DataFrame:
    """Materialize a step whose intermediate data is much larger than its result.

    Scratch tables are deleted when the step finishes, and shuffle files after each of its queries.
    """
    path = scratch_path(spark, "table")
    with shuffle_cleanup(spark), scratch_scope(spark):
        return write_parquet(compute(), path, compact)
