"""Shared helpers for reading corpus tables, computing columns from text and aggregating counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm.kernels.batches import CHUNK_BYTES, text_chunk_slices
from reelkin.sources.files import require_input
from reelkin.sources.tables import table_path

Columns = Mapping[str, np.ndarray | pa.Array | list]

_COUNT_BUFFER_BYTES = 16 << 20


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``<folder>/<name>.parquet``."""
    path = table_path(folder, name)
    require_input(spark, path, f"the table {name}")
    return spark.read.parquet(path)


def text_or_empty() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a join key from the id and a text hash, which distinguishes documents even with null or duplicate ids."""
    # Keep the hash nullable to match stored keys. Otherwise a join would cast the key and reshuffle the texts.
    return F.struct(
        F.col("doc_id"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )


def is_held_out(remainder: int = 0, folds: int = 5) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``remainder``. Nulls are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == remainder, F.lit(True)
    )


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def compute_text_columns(
    compute: Callable[[pa.Array], Columns], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> dict[str, Column]:
    """Build a column over ``text`` for each ``schema`` field. ``compute`` sees a text once, however many are used."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    @F.arrow_udf(struct)
    def compute_batch(texts: pa.Array) -> pa.Array:
        tables = [
            pa.table(compute(texts[chunk]), arrow_schema)
            for chunk in text_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    results = compute_batch(text_or_empty())
    return {name: results[name] for name in struct.names}


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Columns],
    key_schema: str,
    per: str | None = None,
) -> DataFrame:
    """Apply ``count_fn`` to chunks of ``df`` and sum the resulting counts ``n`` by the columns in ``key_schema``.

    ``df`` needs a ``text`` column. ``per`` optionally names a non-null string column to also group by. Each task
    pre-aggregates in bounded memory before the shuffle, so even a hot key produces only a few rows per task.
    """
    schema = StructType.fromDDL(
        f"{key_schema}, {per} string, n bigint" if per else f"{key_schema}, n bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for value in pc.unique(batch[per]) if per else [None]:
            group = batch.filter(pc.equal(batch[per], value)) if per else batch
            for chunk in text_chunk_slices(group["text"]):
                counts = count_fn(group[chunk])
                group_columns = {per: pa.repeat(value, len(counts["n"]))} if per else {}
                yield pa.table({**counts, **group_columns}, arrow_schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _partial_sums(
            counts for batch in batches for counts in count_batch(batch)
        ):
            yield from sums.to_batches(1 << 16)

    return (
        df.mapInArrow(count_partition, schema)
        .groupBy(schema.names[:-1])
        .agg(F.sum("n").alias("n"))
    )


def _partial_sums(counts: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for table in counts:
        buffer.append(table)
        buffer_bytes += table.nbytes
        if buffer_bytes > _COUNT_BUFFER_BYTES:
            buffer = [_summed(buffer)]
            buffer_bytes = buffer[0].nbytes
            if buffer_bytes > _COUNT_BUFFER_BYTES / 2:
                yield buffer.pop()
                buffer_bytes = 0
    if buffer:
        yield _summed(buffer)


def _summed(counts: list[pa.Table]) -> pa.Table:
    *keys, count_col = counts[0].column_names
    sums = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([(count_col, "sum")])
    )
    return sums.select([*keys, f"{count_col}_sum"]).rename_columns([*keys, count_col])
