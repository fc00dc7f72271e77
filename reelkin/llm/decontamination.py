"""Benchmark decontamination: detect documents that overlap a benchmark, to keep test data out of the training set."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import positions_in_runs, run_starts, to_lists
from reelkin.llm.documents import (
    Columns,
    compute_text_columns,
    row_key,
    unused_column_name,
    text_or_empty,
)
from reelkin.llm.kernels.words import (
    Words,
    factorize_values,
    run_sums,
    make_split_table,
)
from reelkin.llm.kernels.wu_manber import WuManber
from reelkin.operators.skew import salted_join
from reelkin.settings import Limits
from reelkin.sources.scratch import materialize

WINDOW_WORDS = 10

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
_PUNCTUATION_SPLIT_TABLE = make_split_table(rb"[^0-9A-Za-z\x80-\xFF]").lower()
_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"

# Approximate index size in bytes per byte of benchmark text.
_INDEX_GROWTH = 16


class _BenchmarkIndex:
    """Search index over the word windows of benchmark items. Patterns are space-padded so only whole words match.

    Windows are deduplicated, so an instruction shared by thousands of items costs a single comparison.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.of(items["text"].combine_chunks(), _PUNCTUATION_SPLIT_TABLE)
        data, offsets = words.joined()
        self._item_ids = items["item_id"].to_pylist()
        widths = np.minimum(words.counts, window_words)
        n_windows = (words.counts - widths + 1) * (words.counts > 0)
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
        first_words = np.repeat(
            run_starts(words.counts), n_windows
        ) + positions_in_runs(n_windows)
        starts = offsets[first_words]
        ends = offsets[first_words + widths[item_indices]]
        patterns, _ = factorize_values(
            pa.array(
                (data[start:end] for start, end in zip(starts, ends)), pa.large_binary()
            )
        )
        _, unique_indices, pattern_counts = np.unique(
            patterns, return_index=True, return_counts=True
        )
        self._items = item_indices[np.argsort(patterns)]
        self._item_offsets = np.append(0, np.cumsum(pattern_counts)).astype(np.int32)
        self._widths = widths[item_indices[unique_indices]].astype(np.int32)
        self._search = WuManber(
            b" " + data, starts[unique_indices], ends[unique_indices] + 1
        )

    def _ids_of(self, patterns: set[int]) -> list[str]:
        runs = (
            self._items[self._item_offsets[pattern] : self._item_offsets[pattern + 1]]
            for pattern in patterns
        )
        return sorted(
            {self._item_ids[item] for run in runs for item in run.tolist()} - {None}
        )

    def findings(self, texts: pa.Array) -> Columns:
        words = Words.of(texts, _PUNCTUATION_SPLIT_TABLE)
        (data, offsets), text_indices = words.joined(), words.owners()
        is_hit = np.zeros(len(text_indices), bool)
        matched_patterns: list[set[int]] = [set() for _ in range(len(texts))]
        for position, pattern in self._search.occurrences(b" " + data):
            start = offsets.searchsorted(position)
            end = start + self._widths[pattern]
            if text_indices[start] == text_indices[end - 1]:
                is_hit[start:end] = True
                matched_patterns[text_indices[start]].add(pattern)
        hits = np.flatnonzero(is_hit)
        hit_positions = (hits - run_starts(words.counts)[text_indices[hits]]).astype(
            np.int32
        )
        return {
            "n_words": words.counts,
            "hit_words": to_lists(hit_positions, run_sums(is_hit, words.counts)),
            "item_ids": [self._ids_of(patterns) for patterns in matched_patterns],
        }


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Match documents against a benchmark and add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. A window is an n-gram of ``window_words`` words from an item;
    a shorter item is a single window, and an item without words has none. ``hit_words`` holds the zero-based positions
    of the document's words covered by any matching window. ``item_ids`` holds the distinct ids of the matched items as
    sorted strings. Items with a null id contribute to ``hit_words`` but are omitted from ``item_ids``.

    The benchmark's size is computed eagerly. A small benchmark is broadcast to every task, so the corpus is never
    shuffled. A larger one is searched one shard at a time, and the matches are joined back to the documents.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    (n_bytes,) = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))))
        .fillna(0)
        .first()
    )
    n_shards = math.ceil(
        n_bytes
        * _INDEX_GROWTH
        / max(Limits.of(docs.sparkSession).broadcast_bytes, 1 << 16)
    )

    def build_match_columns(shard: DataFrame) -> dict[str, Column]:
        return compute_text_columns(
            _BenchmarkIndex(shard.toArrow(), window_words).findings, _MATCH_SCHEMA
        )

    if n_shards <= 1:
        annotated = docs.withColumns(build_match_columns(items))
    else:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_columns = (
            build_match_columns(items.filter(shard_id == index))
            for index in range(n_shards)
        )
        annotated = _with_merged_matches(
            docs, [_materialize_matches(docs, columns) for columns in shard_columns]
        )
    return annotated.withColumn("contaminated", F.size("hit_words") > 0)


def _materialize_matches(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return materialize(
        docs.select(
            row_key().alias("row"),
            *(column.alias(name) for name, column in columns.items()),
        )
    )


def _with_merged_matches(docs: DataFrame, shards: list[DataFrame]) -> DataFrame:
    key = unused_column_name(docs, "row")
    match_col = unused_column_name(docs, "findings")
    array_cols = ("hit_words", "item_ids")
    unions = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in array_cols
    ]
    matches = (
        reduce(DataFrame.union, shards)
        .groupBy("row")
        .agg(F.struct(F.max("n_words").alias("n_words"), *unions))
    )
    joined = salted_join(
        docs.withColumn(key, row_key()), matches.toDF(key, match_col), [key]
    )
    return joined.withColumns(
        {name: F.col(match_col)[name] for name in ("n_words", *array_cols)}
    ).drop(key, match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, with their columns unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("original"))
    return (
        detect_contamination(packed, benchmark, window_words)
        .filter(~F.col("contaminated"))
        .select("original.*")
    )
