"""Multi-pattern string matching that uses shift tables to skip most of the text (Wu and Manber 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelkin.llm.kernels.words import GOLDEN_RATIO, uint64_windows

# A table's shortest pattern limits its maximum shift, so short patterns get separate tables.
_LENGTH_CLASSES = (8, 20)
_LONGEST_WINDOW = 64
_MAX_TABLE_BITS = 26
_BYTES_PER_CURSOR = 512


class _Table:
    """Shift table and hash buckets for a set of patterns, built from the first ``window`` bytes of each."""

    def __init__(
        self, ngrams: np.ndarray, patterns: np.ndarray, starts: np.ndarray, window: int
    ) -> None:
        self._window = window
        self._block = min(8, (window + 1) // 2)
        self._longest_shift = window - self._block + 1
        self._bits = min(
            _MAX_TABLE_BITS, (2 * len(starts) * self._longest_shift + 1024).bit_length()
        )
        self._shifts = np.full(1 << self._bits, self._longest_shift, np.uint8)
        for shift in reversed(range(self._longest_shift)):
            self._shifts[self._suffix_hashes(ngrams, starts - shift)] = shift
        keys = self._bucket_keys(ngrams, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = patterns[order].astype(np.int32)

    def _suffix_hashes(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the last block of each window."""
        blocks = ngrams[starts + (self._window - self._block)] & np.uint64(
            256**self._block - 1
        )
        return (blocks * GOLDEN_RATIO >> (64 - self._bits)).view(np.int64)

    def _bucket_keys(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine each window's suffix hash with a prefix hash that distinguishes patterns within a bucket."""
        prefixes = ngrams[starts] & np.uint64(256 ** min(8, self._window) - 1)
        return self._suffix_hashes(ngrams, starts) << 32 | (
            prefixes * GOLDEN_RATIO >> 32
        ).view(np.int64)

    def candidates(self, ngrams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate match position with the patterns that could start there.

        The scan is vectorized across multiple cursors, each covering its own chunk of the text.
        """
        n_positions = len(ngrams) - self._window + 1
        cursors = np.arange(0, n_positions, _BYTES_PER_CURSOR)
        limits = np.minimum(cursors + _BYTES_PER_CURSOR, n_positions)
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix_hashes(ngrams, cursors)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]

        positions = np.concatenate(zero_shift_positions)
        keys = self._bucket_keys(ngrams, positions)
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        for position, start, end in np.column_stack([positions, starts, ends])[
            starts < ends
        ].tolist():
            yield position, self._patterns[start:end]


class WuManber:
    """Matcher for the non-empty patterns ``source[starts[i]:ends[i]]``, which may overlap and are stored as offsets."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self._source = source
        self._starts = starts.astype(np.uint32)
        self._ends = ends.astype(np.uint32)
        ngrams = uint64_windows(source)
        lengths = ends - starts
        classes = np.digitize(lengths, _LENGTH_CLASSES)
        self._tables = [
            _Table(
                ngrams,
                patterns,
                starts[patterns],
                min(int(lengths[patterns].min()), _LONGEST_WINDOW),
            )
            for patterns in (
                np.flatnonzero(classes == length_class)
                for length_class in np.unique(classes)
            )
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the position and pattern index of every match, including overlapping ones, in no particular order."""
        ngrams = uint64_windows(text)
        for table in self._tables:
            for position, patterns in table.candidates(ngrams):
                for pattern in patterns.tolist():
                    if text.startswith(
                        self._source[self._starts[pattern] : self._ends[pattern]],
                        position,
                    ):
                        yield position, pattern
