"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al. 2004). It depends
only on the window's content. Adjacent windows usually share an anchor, and a run of such windows forms a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelkin.functions.arrays import positions_in_runs
from reelkin.llm.kernels.words import GOLDEN_RATIO, uint64_windows

MAX_PIECE_WINDOWS = 256

_WINDOWS_AT_ONCE = 1 << 15


class Segments(NamedTuple):
    """Text segments. Segment i holds ``n_windows[i]`` windows starting at ``starts[i]``, all in text ``owners[i]``.

    ``may_repeat`` flags segments in which the anchor recurs. Only those can contain duplicate windows.
    """

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    may_repeat: np.ndarray


def split_into_segments(
    data: bytes, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Split the texts delimited by ``offsets`` so each ``window``-byte window of a text is in exactly one segment."""
    changes, anchors, recurrences = _anchor_runs(data, window, anchor_bytes)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([changes, offsets, stops]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_indices]
    text_indices = text_indices[in_bounds]
    run_offsets = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]

    n_segments = -(-(ends - run_offsets) // MAX_PIECE_WINDOWS)
    starts = np.repeat(run_offsets, n_segments) + MAX_PIECE_WINDOWS * positions_in_runs(
        n_segments
    )
    ends = np.minimum(np.repeat(ends, n_segments), starts + MAX_PIECE_WINDOWS)
    may_repeat = np.searchsorted(recurrences, ends - 1) > np.searchsorted(
        recurrences, starts
    )
    segment_anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return Segments(
        np.repeat(text_indices, n_segments),
        starts,
        ends - starts,
        segment_anchors,
        may_repeat,
    )


def _anchor_runs(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor change positions, the new anchors, and windows that start with an anchor the next window shares."""
    empty = np.empty(0, np.int64)
    results = [(empty, empty, empty)]
    for start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        hashes = _substring_hashes(
            data[start : start + _WINDOWS_AT_ONCE + window], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_unchanged = anchors[1:] == anchors[:-1]
        changes = np.flatnonzero(np.append(start == 0, ~is_unchanged))
        recurrences = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == anchors[:-1])
        )
        results.append((start + changes, anchors[changes], start + recurrences))
    return tuple(map(np.concatenate, zip(*results)))


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (at least 8) by combining the hashes of two shorter substrings."""
    hashes = uint64_windows(data)[:-7] * GOLDEN_RATIO
    covered = 8
    hashes ^= hashes >> 32
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes[:-step] * (GOLDEN_RATIO + np.uint64(2 * covered))
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
