"""Grouped processing of narrow numeric rows, packed into compressed payloads to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.functions.arrays import compress_records, decompress_records, iter_chunks
from reelkin.settings import MAX_TASKS

_ROWS_PER_CHUNK = 250_000


def apply_per_block(
    df: DataFrame,
    n_blocks: int,
    dtype: np.dtype,
    sort_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group rows by their zero-based ``block`` id and apply ``func`` to each group.

    ``func`` receives a table with ``block`` and the fields of ``dtype``, which must be non-null. Each task processes
    its rows in bounded chunks and emits one compressed payload per block and chunk. Rows within a payload are sorted
    by ``sort_cols`` so that those columns compress well.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _ROWS_PER_CHUNK):
            chunk = chunk.take(
                np.lexsort(
                    [chunk[name].to_numpy() for name in (*reversed(sort_cols), "block")]
                )
            )
            blocks, offsets = np.unique(chunk["block"].to_numpy(), return_index=True)
            records = np.rec.fromarrays(
                [chunk[name].to_numpy() for name in dtype.names], dtype
            )
            payloads = list(map(compress_records, np.split(records, offsets[1:])))
            yield pa.record_batch(
                {"block": blocks.astype(np.int32), "parcel": payloads}
            )

    def unpack(packed: pa.Table) -> pa.Table:
        records = np.concatenate(
            [
                decompress_records(payload, dtype)
                for payload in packed["parcel"].to_pylist()
            ]
        )
        fields = {name: records[name].copy() for name in dtype.names}
        return pa.table(
            {"block": pa.repeat(packed["block"][0], len(records)), **fields}
        )

    packed_df = df.select("block", *dtype.names).mapInArrow(
        pack, "block int, parcel binary"
    )
    by_block = packed_df.repartitionById(min(n_blocks, MAX_TASKS), "block").groupBy(
        "block"
    )
    return by_block.applyInArrow(lambda packed: func(unpack(packed)), schema)
