"""Exact substring deduplication: remove long repeated passages from a corpus using a suffix array (Lee et al. 2022).

The suffix array is distributed. Suffixes are partitioned into buckets by the anchor (minimizer) of their first window,
so equal windows share a bucket. Each bucket is deep-shallow sorted to a depth of one window, and tied suffixes mark
repeated windows. Three optimizations reduce shuffle size and skew without missing any repeats:

- Adjacent suffixes are shuffled as one text segment, and only if their anchor occurs more than once.
- Identical segments are deduplicated by a 128-bit digest and sorted once, along with their copy count.
- Buckets that are too large for one task are repartitioned by longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelkin.functions.arrays import positions_in_runs, run_starts
from reelkin.llm.documents import row_key, unused_column_name
from reelkin.llm.kernels.batches import chunk_slices, text_chunk_slices, rebatch_by_key
from reelkin.llm.kernels.minimizers import split_into_segments
from reelkin.llm.kernels.suffix_sort import KEY_BYTES, suffix_ranks
from reelkin.llm.kernels.words import flatten_bytes, run_sums
from reelkin.operators.skew import skew_join, disable_broadcast, salted_join
from reelkin.settings import Limits
from reelkin.sources.scratch import materialize_with_cleanup, materialize

MIN_REPEAT_BYTES = 200

_SUFFIXES_PER_CHUNK = 50_000


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add ``removed``, the maximal spans (``start``, ``end``) of repeated bytes, and ``kept``, the remaining bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs elsewhere in the same text or
    another. All occurrences are removed, including the first. Substrings may overlap but never span texts. Texts are
    compared as raw bytes, so ``kept`` is binary and may contain partial characters. Duplicate rows also count as
    repeats of each other.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"A repeat has at least {KEY_BYTES} bytes")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        row_key().alias("id"),
        content.alias("content"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    anchor_lengths = sorted(
        {
            max(KEY_BYTES, length)
            for length in (min_bytes // 3, min_bytes * 7 // 8, min_bytes)
        }
    )
    runs = _find_repeated_windows(
        texts.filter(F.length("content") >= min_bytes), min_bytes, anchor_lengths
    )

    key_col = unused_column_name(docs, "row")
    runs_col = unused_column_name(docs, "runs")
    runs_by_doc = runs.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end")))
    )
    joined = salted_join(
        docs.withColumn(key_col, row_key()),
        runs_by_doc.toDF(key_col, runs_col),
        [key_col],
        "left",
    )
    result = _remove_windows(content, F.col(runs_col), min_bytes)
    return joined.withColumns(
        {"removed": result["removed"], "kept": result["kept"]}
    ).drop(key_col, runs_col)


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Find runs (``id``, ``start``, ``end``) of repeated-window starts in texts (``id``, ``content``, ``copies``)."""
    spark, (anchor_bytes, *longer_anchors) = texts.sparkSession, anchor_lengths

    def find_candidate_segments() -> DataFrame:
        segments = materialize(_pieces(texts, window, anchor_bytes))
        counts = segments.groupBy("anchor").agg(
            F.sum(F.col("copies") + F.col("may_repeat").cast("int")).alias("n")
        )
        shared_anchors = materialize(counts.filter(F.col("n") > 1).select("anchor"))
        return salted_join(
            segments.drop("may_repeat"), shared_anchors, ["anchor"], "left_semi"
        )

    def find_runs_in_texts() -> DataFrame:
        segments = materialize_with_cleanup(spark, find_candidate_segments)
        representative = F.min(F.struct("id", "start", "n_windows")).alias("example")
        merged = segments.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), representative
        )
        distinct = materialize(merged.select("anchor", "digest", "copies", "example.*"))
        runs = materialize(
            _merge_runs(_find_runs_in_segments(distinct, texts, window, longer_anchors))
        )
        joined = salted_join(segments.select("id", "start", "digest"), runs, ["digest"])
        exploded = joined.select("id", "start", F.inline("runs"))
        return exploded.selectExpr(
            "id", "start + first AS start", "start + stop AS end"
        )

    return materialize_with_cleanup(spark, find_runs_in_texts)


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs into one row per segment, with its ``digest`` and maximal ``runs`` (``first``, ``stop``).

    Input runs must not overlap. A repartitioned segment yields fragmented runs, at worst one per window. Merging them
    once here avoids joining every fragment to every copy of the segment.
    """
    bounds = runs.groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    starts = F.sort_array(F.array_except("starts", "ends")).alias("first")
    stops = F.sort_array(F.array_except("ends", "starts")).alias("stop")
    return bounds.select(
        F.col("id").alias("digest"), F.arrays_zip(starts, stops).alias("runs")
    )


def _find_runs_in_segments(
    segments: DataFrame, texts: DataFrame, window: int, longer_anchors: Sequence[int]
) -> DataFrame:
    """Like ``_find_repeated_windows``, but for materialized, distinct segments. The output ``id`` is their digest."""
    with_content = _with_content(segments, texts, window)
    if not longer_anchors:
        return _sort_buckets(with_content, window)
    sizes = segments.groupBy("anchor").agg(F.sum("n_windows").alias("n"))
    hot_keys = materialize(
        sizes.filter(
            F.col("n") > Limits.of(segments.sparkSession).rows_per_task // 8
        ).select("anchor")
    )
    if not (n_hot_keys := hot_keys.count()):
        return _sort_buckets(with_content, window)
    with_content = materialize(with_content)
    regular, skewed = (
        skew_join(with_content, hot_keys, "anchor", how, table_rows=n_hot_keys)
        for how in ("left_anti", "left_semi")
    )
    return _sort_buckets(regular, window).union(
        _find_repeated_windows(skewed.drop("anchor"), window, longer_anchors)
    )


def _pieces(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch["content"])
        ):
            data, offsets = flatten_bytes(rows["content"])
            segments = split_into_segments(data, offsets, window, anchor_bytes)
            bounds = zip(
                segments.starts.tolist(),
                (segments.starts + segments.n_windows + window - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    "id": rows["id"].take(segments.owners),
                    "copies": rows["copies"].take(segments.owners),
                    "start": (segments.starts - offsets[segments.owners]).astype(
                        np.int32
                    ),
                    "n_windows": segments.n_windows.astype(np.int32),
                    "anchor": segments.anchors,
                    "may_repeat": segments.may_repeat,
                    "digest": pa.array(
                        [xxh3_128_digest(data[start:end]) for start, end in bounds],
                        pa.binary(),
                    ),
                }
            )

    columns = "copies bigint, start int, n_windows int, anchor bigint, may_repeat boolean, digest binary"
    return texts.mapInArrow(
        segment_batches, f"id {dict(texts.dtypes)['id']}, {columns}"
    )


def _with_content(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Extract each segment from its source text and return it as a separate text row with its ``anchor``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch["content"])
        ):
            data, offsets = flatten_bytes(rows["content"])
            digests, copies, anchors, starts, n_windows = pc.list_flatten(
                rows["wanted"]
            ).flatten()
            starts = (
                offsets[pc.list_parent_indices(rows["wanted"]).to_numpy()]
                + starts.to_numpy()
            )
            bounds = zip(
                starts.tolist(), (starts + n_windows.to_numpy() + window - 1).tolist()
            )
            contents = pa.array([data[start:end] for start, end in bounds], pa.binary())
            yield pa.record_batch(
                {
                    "id": digests,
                    "content": contents,
                    "copies": copies,
                    "anchor": anchors,
                }
            )

    segment = F.struct("digest", "copies", "anchor", "start", "n_windows")
    segments_by_text = (
        segments.repartition("id")
        .groupBy("id")
        .agg(F.collect_list(segment).alias("wanted"))
    )
    sources = (
        texts.select("id", "content")
        .dropDuplicates(["id"])
        .join(disable_broadcast(segments_by_text), "id")
    )
    return sources.drop("id").mapInArrow(
        extract_segments, "id binary, content binary, copies bigint, anchor bigint"
    )


def _sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, n_segments in rebatch_by_key(batches, "anchor"):
            n_suffixes = run_sums(
                pc.binary_length(rows["content"]).to_numpy() - window + 1, n_segments
            )
            first_rows = run_starts(n_segments)
            for chunk in chunk_slices(n_suffixes, _SUFFIXES_PER_CHUNK):
                yield _find_duplicate_runs(
                    rows.slice(first_rows[chunk.start], n_segments[chunk].sum()),
                    n_suffixes[chunk],
                    window,
                )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_partition_runs, "id binary, start int, end int")
    )


def _find_duplicate_runs(
    segments: pa.RecordBatch, bucket_sizes: np.ndarray, window: int
) -> pa.RecordBatch:
    """Sort the suffixes in a batch of complete buckets and return the runs of suffixes with duplicate ranks."""
    data, offsets = flatten_bytes(segments["content"])
    n_windows = np.diff(offsets) - window + 1
    starts = np.repeat(offsets[:-1], n_windows) + positions_in_runs(n_windows)
    ranks = suffix_ranks(data, starts, bucket_sizes, window)
    tied = starts[
        np.bincount(ranks, np.repeat(segments["copies"].to_numpy(), n_windows))[ranks]
        > 1
    ]
    first_starts = tied[np.diff(tied, prepend=-2) > 1]
    last_starts = tied[np.diff(tied, append=len(data) + 1) > 1]
    segment_indices = np.searchsorted(offsets, first_starts, "right") - 1
    bounds = (
        np.array([first_starts, last_starts + 1]) - offsets[segment_indices]
    ).astype(np.int32)
    return pa.record_batch(
        {
            "id": segments["id"].take(segment_indices),
            "start": bounds[0],
            "end": bounds[1],
        }
    )


def _remove_windows(content: Column, runs: Column, window: int) -> Column:
    """Return the spans covered by the sorted window ``runs``, and the bytes outside those spans."""
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def remove_spans(text: bytes, text_runs: list[dict] | None) -> dict:
        bounds = [0]
        for run in text_runs or ():
            if len(bounds) > 1 and run["start"] <= bounds[-1]:
                bounds[-1] = run["end"] + window - 1
            else:
                bounds += [run["start"], run["end"] + window - 1]
        remaining = b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], [*bounds[1::2], len(text)])
        )
        return {"removed": list(zip(bounds[1::2], bounds[2::2])), "kept": remaining}

    @F.arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept: binary>")
    def remove_spans_udf(texts: pa.Array, runs_by_text: pa.Array) -> pa.Array:
        results = (
            remove_spans(text.as_py(), text_runs.as_py())
            for text, text_runs in zip(texts, runs_by_text)
        )
        return pa.array(
            results,
            pa.struct([("removed", pa.list_(span_type)), ("kept", pa.binary())]),
        )

    return remove_spans_udf(content, runs)
