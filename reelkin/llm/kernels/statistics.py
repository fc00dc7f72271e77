"""Exact per-text counts shared by the quality rules and the quality classifier."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.functions.arrays import positions_in_runs
from reelkin.llm.kernels.words import (
    split_at_offsets,
    flatten_bytes,
    flatten_lines,
    factorize_values,
    run_sums,
)

# Character classes, matched on the leading byte of the UTF-8 encoding.
CHARACTER_CLASSES = {
    "lower": rb"[a-z]",
    "upper": rb"[A-Z]",
    "digit": rb"[0-9]",
    "space": rb"[\x20\x09\x0B-\x0D]",
    "line_feed": rb"\n",
    "punctuation": rb"""[.,;:'"()-]""",
    "emphasis": rb"[!?]",
    "symbol": rb"[#*$%&|<>]",
    "other_sign": rb"[+/=@\[\\\]^_`{}~]",
    "control": rb"[\x00-\x08\x0E-\x1F\x7F]",
    "accented": rb"[\xC3-\xCD]",
    "other_alphabet": rb"[\xCE-\xE1]",
    "typographic": rb"[\xC2\xE2]",
    "east_asian": rb"[\xE3-\xEF]",
    "pictograph": rb"[\xF0-\xF7]",
}
_CLASSES_OF_BYTE = np.array(
    [
        [
            bool(re.match(pattern, bytes([byte])))
            for pattern in CHARACTER_CLASSES.values()
        ]
        for byte in range(256)
    ],
    float,
)


def character_counts(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of ``CHARACTER_CLASSES``, returning one row per text."""
    data, offsets = flatten_bytes(texts)
    text_bytes = np.split(np.frombuffer(data, np.uint8), offsets[1:-1])
    return (
        np.array([np.bincount(text, minlength=256) for text in text_bytes])
        @ _CLASSES_OF_BYTE
    ).astype(np.int64)


def sum_class_counts(counts: np.ndarray, *names: str) -> np.ndarray:
    return counts[:, [list(CHARACTER_CLASSES).index(name) for name in names]].sum(
        axis=1
    )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row of the 32-bit ``columns``, in order of first occurrence."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return factorize_values(packed)[0]


def count_repeated_words(
    word_ids: np.ndarray, counts: np.ndarray, window: int
) -> np.ndarray:
    """Count each text's words covered by n-grams of ``window`` words that repeat in it. Equal words share an id."""
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(positions_in_runs(counts) + window <= counts[text_indices])
    ngram_ids = factorize_rows(
        text_indices[starts], *(word_ids[starts + offset] for offset in range(window))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(window):
        is_covered[repeated_starts + offset] = True
    return run_sums(is_covered, counts)


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    data, offsets = flatten_lines(texts)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    lines = split_at_offsets(data, np.append(0, ends))
    has_word = ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)
    text_indices = np.searchsorted(offsets, ends[has_word]) - 1
    distinct = np.unique(
        text_indices * len(lines) + factorize_values(lines)[0][has_word]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct // len(lines), minlength=len(texts))
