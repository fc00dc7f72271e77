"""Compute pairwise intersection sizes between the two blocks of sets in a tile, locally within one task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from reelkin.functions.arrays import (
    ListColumn,
    flatten_values,
    list_lengths,
    positions_in_runs,
    run_starts,
)

# Sparse counting is cheaper for elements shared by less than this fraction of a tile's pairs.
_DENSITY_THRESHOLD = 1 / 1000
# Two counts of this bit width can be packed into a float32 without rounding.
_COUNT_BITS = 12
_COLUMN_BATCH_SIZE = 2**_COUNT_BITS - 1
_PAIR_BATCH_SIZE = 2_000_000


class _SparseBlock(NamedTuple):
    """Sets in COO format: set ``owners[i]`` contains ``elements[i]``, and ``holders[e]`` sets contain element id e."""

    n_sets: int
    owners: np.ndarray
    elements: np.ndarray
    holders: np.ndarray


def compute_intersection_sizes(
    left_sets: ListColumn, right_sets: ListColumn
) -> np.ndarray:
    """Return the intersection size of every left set with every right set."""
    left_values = flatten_values(left_sets)
    codes, uniques = pd.factorize(
        np.concatenate([left_values, flatten_values(right_sets)])
    )

    def build_block(sets: ListColumn, elements: np.ndarray) -> _SparseBlock:
        set_ids = np.repeat(np.arange(len(sets)), list_lengths(sets))
        return _SparseBlock(
            len(sets), set_ids, elements, np.bincount(elements, minlength=len(uniques))
        )

    left = build_block(left_sets, codes[: len(left_values)])
    right = build_block(right_sets, codes[len(left_values) :])
    n_pairs = left.holders * right.holders
    is_dense = n_pairs > _DENSITY_THRESHOLD * left.n_sets * right.n_sets
    return _count_overlaps_dense(left, right, is_dense) + _count_overlaps_sparse(
        left, right, ~is_dense & (n_pairs > 0)
    )


def _count_overlaps_dense(
    left: _SparseBlock, right: _SparseBlock, element_mask: np.ndarray
) -> np.ndarray:
    """Count overlaps by multiplying binary set-by-element matrices, a few thousand columns at a time.

    Two left sets are packed into each row, one in the low bits and one in the high bits, which halves the work.
    """
    n_columns = int(element_mask.sum())
    n_chunks = -(-n_columns // _COLUMN_BATCH_SIZE)
    chunk_ids, column_ids = np.divmod(np.cumsum(element_mask) - 1, _COLUMN_BATCH_SIZE)
    chunk_ids = np.where(element_mask, chunk_ids, n_chunks).astype(
        np.min_scalar_type(n_chunks)
    )

    def iter_membership_matrices(block: _SparseBlock) -> Iterator[np.ndarray]:
        chunks = chunk_ids[block.elements]
        for chunk in range(n_chunks):
            idx = np.flatnonzero(chunks == chunk)
            width = min(_COLUMN_BATCH_SIZE, n_columns - chunk * _COLUMN_BATCH_SIZE)
            matrix = np.zeros((block.n_sets + block.n_sets % 2, width), np.uint8)
            matrix.ravel()[
                block.owners[idx] * width + column_ids[block.elements[idx]]
            ] = 1
            yield matrix

    overlaps = np.zeros((left.n_sets + left.n_sets % 2, right.n_sets), np.int64)
    for left_matrix, right_matrix in zip(
        iter_membership_matrices(left), iter_membership_matrices(right)
    ):
        packed = left_matrix[1::2] * np.float32(2**_COUNT_BITS) + left_matrix[::2]
        counts = (packed @ right_matrix[: right.n_sets].astype(np.float32).T).astype(
            np.int32
        )
        overlaps[::2] += counts & _COLUMN_BATCH_SIZE
        overlaps[1::2] += counts >> _COUNT_BITS
    return overlaps[: left.n_sets]


def _count_overlaps_sparse(
    left: _SparseBlock, right: _SparseBlock, element_mask: np.ndarray
) -> np.ndarray:
    """Count overlaps by looking up each left set's elements in an inverted index of the right sets."""
    right_idx = np.flatnonzero(element_mask[right.elements])
    inverted_index = right.owners[right_idx[np.argsort(right.elements[right_idx])]]
    offsets = run_starts(right.holders * element_mask)

    overlaps = np.zeros(left.n_sets * right.n_sets, np.int64)
    n_chunks = (
        1 + (left.holders * right.holders)[element_mask].sum() // _PAIR_BATCH_SIZE
    )
    for left_idx in np.array_split(
        np.flatnonzero(element_mask[left.elements]), n_chunks
    ):
        elements = left.elements[left_idx]
        n_matches = right.holders[elements]
        right_set_ids = inverted_index[
            np.repeat(offsets[elements], n_matches) + positions_in_runs(n_matches)
        ]
        left_set_ids = np.repeat(left.owners[left_idx], n_matches)
        overlaps += np.bincount(
            left_set_ids * right.n_sets + right_set_ids, minlength=len(overlaps)
        )
    return overlaps.reshape(left.n_sets, right.n_sets)
