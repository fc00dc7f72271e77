"""Helpers for splitting a task's rows into chunks to bound memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def chunk_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cumulative, start = np.cumsum(weights), 0
    while start < len(cumulative):
        limit = cumulative[start] - weights[start] + max_weight
        stop = max(start + 1, int(np.searchsorted(cumulative, limit, "right")))
        yield slice(start, stop)
        start = stop


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return chunk_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64), chunk_bytes
    )


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values in a non-empty array."""
    return np.diff(
        np.flatnonzero(values[1:] != values[:-1]), prepend=-1, append=len(values) - 1
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *group_sizes, n_pending = run_lengths(rows[key].to_numpy())
        if group_sizes:
            yield rows[:-n_pending], np.array(group_sizes)
        pending = [rows[-n_pending:]]
    for rows in pending:
        yield rows, np.array([len(rows)])
