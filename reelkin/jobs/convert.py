"""Convert a CSV dataset to Parquet."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reelkin.concurrency import parallel_map
from reelkin.sources.csv_files import read_csv
from reelkin.sources.files import require_disjoint_paths, require_input
from reelkin.sources.sizes import stored_size
from reelkin.sources.tables import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """Output and statistics of a conversion. The size fields are None if they could not be measured."""

    destination: str
    rows: DataFrame
    n_records: int
    n_files: int | None = None
    csv_bytes: int | None = None
    parquet_bytes: int | None = None

    @property
    def ratio(self) -> float | None:
        return self.csv_bytes / self.parquet_bytes if self.parquet_bytes else None


def default_destination(source: str) -> str:
    stem, _ = posixpath.splitext(source.rstrip("/"))
    return f"{stem}.parquet"


def convert_csv(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    dataset: str = "ratings",
) -> ConversionResult:
    """Convert a CSV file or directory to typed, Snappy-compressed Parquet, overwriting ``destination``.

    The destination defaults to the source path with its extension replaced by ``.parquet``.
    """
    destination = destination or default_destination(source)
    require_input(spark, source, f"the {dataset} CSV")
    require_disjoint_paths(spark, source, destination)
    df = write_parquet(read_csv(spark, source, dataset), destination)
    result = ConversionResult(
        destination, df, df.count(), *_sizes(spark, source, destination)
    )
    log.info("Wrote %d %s records to %s", result.n_records, dataset, destination)
    if result.ratio is not None:
        log.info(
            "%d bytes as CSV, %d as Parquet, ratio %.2f",
            result.csv_bytes,
            result.parquet_bytes,
            result.ratio,
        )
    return result


def _sizes(spark: SparkSession, source: str, destination: str) -> tuple[int, ...]:
    try:
        csv_size, parquet_size = parallel_map(
            spark, lambda p: stored_size(spark, p).first(), [source, destination]
        )
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.warning(
            "The conversion succeeded, but its sizes could not be measured: %s", error
        )
        return ()
    return csv_size.n_files, csv_size.bytes, parquet_size.bytes
