"""Versioned Parquet tables that can be read while they are being updated.

Each write goes to a new numbered folder and is committed by a marker file. Writes are therefore atomic and
idempotent: a partial write leaves the table unchanged, and repeating a committed version is a no-op.
Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.sources.files import StoredPath
from reelkin.sources.tables import create_local_df, write_parquet

COMMIT_MARKER = "_COMPLETE"

MergeFn = Callable[[DataFrame], DataFrame]


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written_here: set[int] = set()

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = StoredPath(
            self.spark, f"{self.path}/[0-9]*/{COMMIT_MARKER}"
        ).matches()
        return sorted(int(marker.split("/")[-2]) for marker in markers)

    def folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _marker(self, version: int) -> StoredPath:
        return StoredPath(self.spark, f"{self.folder(version)}/{COMMIT_MARKER}")

    def _write(self, df: DataFrame, version: int) -> None:
        write_parquet(df, self.folder(version))
        self._marker(version).touch()
        self._written_here.add(version)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _retire(self, versions: Iterable[int]) -> None:
        """Delete the given versions if this instance wrote them. Versions from earlier runs are kept."""
        for version in self._written_here.intersection(versions):
            StoredPath(self.spark, self.folder(version)).remove()
            self._written_here.remove(version)


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on each write. Recent versions are retained for in-flight readers."""

    KEPT_VERSIONS = 5

    def version(self) -> int:
        """Return the current version, or -1 if none has been published."""
        return max(self.numbers(), default=-1)

    def read(self) -> DataFrame:
        return self._read([self.folder(version) for version in self.numbers()[-1:]])

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as the new snapshot. Passing a version no newer than the current one is a no-op."""
        current_version = self.version()
        if version is None or version > current_version:
            self._write(df, current_version + 1 if version is None else version)
            self._retire(self.numbers()[: -self.KEPT_VERSIONS])


class BatchTable(_VersionedTable):
    """A table that appends one folder per micro-batch, so the cost of an append depends only on the batch size.

    ``merge_fn`` merges rows from multiple batches into the table's current state, e.g. the sum or latest row per key.
    Every ``compaction_interval`` batches, the result is saved as a compacted snapshot that later reads start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFn | None = None,
        compaction_interval: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self._fold = merge_fn
        self._fold_every = compaction_interval
        self._folded = SnapshotTable(spark, f"{path}/folded", schema)

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max([self._folded.version(), *self.numbers()])

    def _live_folders(self) -> list[str]:
        """Return the folders of the latest compacted snapshot, if any, and all later batches."""
        snapshot_version = self._folded.version()
        snapshot_folders = (
            [self._folded.folder(snapshot_version)] if snapshot_version >= 0 else []
        )
        return snapshot_folders + [
            self.folder(batch_id)
            for batch_id in self.numbers()
            if batch_id > snapshot_version
        ]

    def entries(self) -> DataFrame:
        """Return the unmerged rows, so callers can filter by key before merging."""
        return self._read(self._live_folders())

    def oldest_and_later(self) -> tuple[DataFrame, DataFrame]:
        """Split the unmerged rows into the base (latest snapshot, or else the first batch) and all later batches."""
        folders = self._live_folders()
        return self._read(folders[:1]), self._read(folders[1:])

    def read(self) -> DataFrame:
        return self._fold(self.entries()) if self._fold else self.entries()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been committed."""
        snapshot_version = self._folded.version()
        if batch_id <= snapshot_version or self._marker(batch_id).exists():
            return
        self._write(self._laid_out(df), batch_id)
        if self._fold and batch_id - snapshot_version >= self._fold_every:
            self._folded.publish(self._laid_out(self.read()), batch_id)
            self._retire(range(snapshot_version + 1))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(BatchTable):
    """A ``BatchTable`` whose rows are clustered into hash buckets on the ``key`` column.

    Parquet row group statistics on the bucket column let lookups of a few keys skip most of the table.
    """

    N_BUCKETS = 4096

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge_fn: MergeFn | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, bucket bigint", merge_fn)
        self._key, self._bucket = key, F.pmod(F.xxhash64(key), F.lit(self.N_BUCKETS))

    def entries(self) -> DataFrame:
        return super().entries().drop("bucket")

    def entries_near(self, keys: DataFrame) -> DataFrame:
        """Return unmerged rows from the buckets of ``keys`` (a single column). May include rows for other keys."""
        buckets = keys.toDF(self._key).select(self._bucket).distinct().collect()
        in_list = ", ".join(["-1", *(str(bucket) for (bucket,) in buckets)])
        return super().entries().filter(f"bucket IN ({in_list})").drop("bucket")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        # Unlike repartition, the rebalance hint splits a bucket skewed by a hot key across tasks.
        return (
            df.withColumn("bucket", self._bucket)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )
