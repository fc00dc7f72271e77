"""Between Arrow list columns and flat NumPy arrays, for the steps that do matrix work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_values(lists: ListColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: ListColumn) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Each value's place within its run, from 0."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lengths)), pa.int32())


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(_offsets(lengths), values)


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Each run of values as its raw bytes."""
    offsets = _offsets(lengths * values.itemsize).buffers()[1]
    data = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def unpack(runs: ListColumn, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values and lengths that ``pack`` was given."""
    values = np.frombuffer(b"".join(runs.to_numpy(zero_copy_only=False)), dtype)
    return values, pc.binary_length(runs).to_numpy().astype(np.int64) // values.itemsize


def to_matrix(vectors: ListColumn) -> np.ndarray:
    """A non-empty column of equally long vectors, as lists or as packed 32-bit floats, one per matrix row."""
    values = (
        flatten_values(vectors)
        if pa.types.is_list(vectors.type)
        else unpack(vectors, np.float32)[0]
    )
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray, packed: bool = False) -> pa.Array:
    """One list per matrix row, or with ``packed`` the row's bytes."""
    lengths = np.full(len(matrix), matrix.shape[1])
    return pack(matrix, lengths) if packed else to_lists(matrix.ravel(), lengths)


def iter_chunks(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """A task's batches joined into non-empty tables. Each ends with the batch that brings it to ``n_rows``."""
    waiting, n_waiting = [], 0
    for batch in batches:
        waiting.append(batch)
        n_waiting += len(batch)
        if n_waiting >= n_rows:
            yield pa.Table.from_batches(waiting)
            waiting, n_waiting = [], 0
    if n_waiting:
        yield pa.Table.from_batches(waiting)


def compress_records(records: np.ndarray) -> bytes:
    """Records as compressed bytes. Laid out by byte, their constant fields and high bytes take next to no room."""
    by_byte = (
        np.frombuffer(records.tobytes(), np.uint8)
        .reshape(len(records), records.itemsize)
        .T.copy()
    )
    return len(records).to_bytes(4, "little") + pa.compress(
        by_byte, "zstd", asbytes=True
    )


def decompress_records(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    """The records that ``compress_records`` was given."""
    length = int.from_bytes(compressed[:4], "little")
    by_byte = np.frombuffer(
        pa.decompress(compressed[4:], length * dtype.itemsize, "zstd"), np.uint8
    )
    return np.frombuffer(by_byte.reshape(dtype.itemsize, length).T.copy(), dtype)


def compress_sets(sets: ListColumn) -> pa.Array:
    """Each list of ids as compressed bytes: the gaps of the sorted ids, laid out by byte, of which most are zero."""
    codec = pa.Codec("zstd")
    values = flatten_values(sets).astype(np.int64)
    lengths = list_lengths(sets)
    runs = []
    for start, length in zip(run_starts(lengths).tolist(), lengths.tolist()):
        gaps = np.sort(values[start : start + length])
        gaps[1:] = gaps[1:] - gaps[:-1]
        by_byte = gaps.view(np.uint8).reshape(length, 8).T.tobytes()
        runs.append(
            length.to_bytes(4, "little") + codec.compress(by_byte, asbytes=True)
        )
    return pa.array(runs, pa.binary())


def decompress_sets(compressed: ListColumn) -> pa.Array:
    """The lists that ``compress_sets`` was given, each ascending."""
    codec = pa.Codec("zstd")
    runs = compressed.to_pylist()
    lengths = np.array([int.from_bytes(run[:4], "little") for run in runs], np.int64)
    values = np.empty(lengths.sum(), np.int64)
    for run, start, length in zip(runs, run_starts(lengths).tolist(), lengths.tolist()):
        ids = values[start : start + length]
        by_byte = np.frombuffer(codec.decompress(run[4:], 8 * length), np.uint8)
        ids.view(np.uint8).reshape(length, 8)[:] = by_byte.reshape(8, length).T
        np.cumsum(ids, out=ids)
    return to_lists(values, lengths)
