"""Vectorized tokenization of text batches in a contiguous byte buffer, without creating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def make_split_table(separators: bytes) -> bytes:
    """Build a byte translation table mapping the ``separators`` regex class to spaces. Call ``lower()`` to fold A-Z."""
    return re.sub(separators, b" ", bytes(range(256)))


WHITESPACE_SPLIT_TABLE = make_split_table(rb"[\x20\x09-\x0D]")
_NON_LETTER_SPLIT_TABLE = make_split_table(rb"[^A-Za-z\x80-\xFF]")


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Apply ``flatten_bytes`` with a newline appended to each text, so that no word or line spans two texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at every offset as a uint64, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def factorize_values(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(vocabulary: pd.Index, strings: pa.Array) -> np.ndarray:
    """Return each string's index in the vocabulary, or -1 if it is missing."""
    return vocabulary.get_indexer(
        pd.Index(strings.to_numpy(zero_copy_only=False), dtype=object)
    )


class Words(NamedTuple):
    """Tokenized texts. Word i is ``data[starts[i]:ends[i]]``, followed by a space. ``counts`` is words per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE) -> Words:
        data, offsets = flatten_lines(texts)
        data = data.translate(split_table)
        in_word = np.frombuffer(b" " + data, np.uint8) != SPACE
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Tokenize texts into lowercase runs of Unicode letters and marks."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " ")
        return cls.of(pc.utf8_lower(cleaned), _NON_LETTER_SPLIT_TABLE)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self, with_space: bool = False) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.starts, self.ends + with_space]), len(self.data)
        )
        return split_at_offsets(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        return factorize_values(self.strings())

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Apply ``flatten_bytes`` to the words, each followed by a single space."""
        return flatten_bytes(self.strings(with_space=True))


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` along the first axis in consecutive runs of the given ``lengths``. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, (np.cumsum(lengths) - lengths)[lengths > 0], dtype=sums.dtype
        )
    return sums
