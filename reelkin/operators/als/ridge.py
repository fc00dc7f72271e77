"""Batched ridge regression solver, run by each task on its block of users or movies."""

from __future__ import annotations

import numpy as np

from reelkin.functions.arrays import run_starts

_ELEMENTS_PER_CHUNK = 100_000
_PADDING_FACTOR = 1.1
_CELLS_PER_CHUNK = 1024


def solve_ridges(
    factors: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Solve one weighted ridge regression per contiguous run of cells.

    Each solution x minimizes sum(weight * (factors[index] . x - target)^2) + sum(penalty * x^2). ``penalties`` has one
    row per run, holding either a single positive value or one per coordinate. Runs of similar length are padded with
    zero-weight cells and solved as a batch. All sums are accumulated in float64.
    """
    rank = factors.shape[1]
    offsets = run_starts(lengths)
    sqrt_weights = np.sqrt(weights, dtype=float)
    solutions = np.empty((len(lengths), rank))
    is_long = lengths > _CELLS_PER_CHUNK
    for run in np.flatnonzero(is_long):
        cells = slice(offsets[run], offsets[run] + lengths[run])
        equations = normal_equations(
            factors, indices[cells], weights[cells], targets[cells]
        )[None]
        solutions[run] = _solve_regularized(
            equations[:, :, :-1], penalties[run], equations[:, :, -1:]
        )[0, :, 0]

    length_buckets = np.ceil(np.log(lengths) / np.log(_PADDING_FACTOR))
    for bucket in np.unique(length_buckets[~is_long]):
        bucket_runs = np.flatnonzero((length_buckets == bucket) & ~is_long)
        positions = np.arange(lengths[bucket_runs].max())
        batch_size = max(1, _ELEMENTS_PER_CHUNK // (len(positions) * rank))
        for runs in np.split(
            bucket_runs, range(batch_size, len(bucket_runs), batch_size)
        ):
            cells = offsets[runs, None] + np.minimum(positions, lengths[runs, None] - 1)
            scales = np.where(positions < lengths[runs, None], sqrt_weights[cells], 0)
            designs = _scaled_rows(factors, indices[cells], scales)
            solutions[runs] = _solve_batch(
                designs, (targets[cells] * scales)[:, :, None], penalties[runs]
            )
    return solutions


def _scaled_rows(
    factors: np.ndarray, indices: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    rows = factors.take(indices, axis=0).astype(float, copy=False)
    to_scale = np.nonzero(scales != 1)
    rows[to_scale] *= scales[to_scale][:, None]
    return rows


def _solve_batch(
    designs: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve a batch of ridge regressions, using the smaller dual form when ``n_cells < rank``, as for most movies."""
    _, n_cells, rank = designs.shape
    if n_cells >= rank:
        return _solve_regularized(
            designs.mT @ designs, penalties, designs.mT @ targets
        )[:, :, 0]
    if penalties.shape[1] == 1:
        return (
            designs.mT @ _solve_regularized(designs @ designs.mT, penalties, targets)
        )[:, :, 0]
    scaled_designs_t = (designs / penalties[:, None, :]).mT
    return (
        scaled_designs_t @ _solve_regularized(designs @ scaled_designs_t, 1, targets)
    )[:, :, 0]


def _solve_regularized(
    grams: np.ndarray, penalties: np.ndarray | int, rhs: np.ndarray
) -> np.ndarray:
    np.einsum("nii->ni", grams)[:] += penalties
    return np.linalg.solve(grams, rhs)


def normal_equations(
    factors: np.ndarray, indices: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix with the right-hand side as its last column. Partial results for a run can be summed."""
    rank = factors.shape[1]
    sqrt_weights = np.sqrt(weights, dtype=float)
    gram, rhs = np.zeros((rank, rank)), np.zeros(rank)
    for start in range(0, len(indices), _CELLS_PER_CHUNK):
        cells = slice(start, start + _CELLS_PER_CHUNK)
        design = _scaled_rows(factors, indices[cells], sqrt_weights[cells])
        gram += design.T @ design
        rhs += (targets[cells] * sqrt_weights[cells]) @ design
    return np.column_stack([gram, rhs])
