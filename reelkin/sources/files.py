"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoredPath:
    """A path on local disk, HDFS or an object store, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def touch(self) -> None:
        self._system.create(self._path, True).close()

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def rename(self, target: StoredPath) -> None:
        """Rename this path to ``target``, which must be on the same file system and must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.qualified()} to {target.qualified()}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Fail fast with a clear error if nothing exists at ``path``."""
    if not StoredPath(spark, path).matches():
        raise FileNotFoundError(f"Cannot find {description} at {path}")


def require_disjoint_paths(spark: SparkSession, source: str, destination: str) -> None:
    """Raise ``ValueError`` if the source and destination are the same or one contains the other."""
    outer, inner = sorted(
        StoredPath(spark, path).qualified().rstrip("/") + "/"
        for path in (source, destination)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"Writing to {destination} would overwrite or change the input {source}"
        )
