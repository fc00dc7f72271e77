"""Tests for suffix sorting and repeated passage removal, checked against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries, repeats
from reelkin.llm.kernels import minimizers
from reelkin.llm.kernels.suffix_sort import suffix_ranks
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, session_settings

# Use only a few distinct blocks to produce long common prefixes.
BLOCKS = [b"a" * 9, b"ab" * 11, b"\xff", b"\x00", b"abc\x80" * 5]
REPETITIVE_BYTES = st.lists(st.sampled_from(BLOCKS), min_size=12).map(b"".join)


def reference_remove_repeats(texts, window_size):
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded
    ]
    hash_counts = Counter(
        key for window_hashes in hashes_by_text for key in window_hashes
    )
    results = []
    for data, window_hashes in zip(encoded, hashes_by_text):
        is_removed = np.zeros(len(data), bool)
        for start in [
            start for start, key in enumerate(window_hashes) if hash_counts[key] > 1
        ]:
            is_removed[start : start + window_size] = True
        spans = [run.span() for run in re.finditer(b"\x01+", is_removed.tobytes())]
        results.append((spans, np.frombuffer(data, np.uint8)[~is_removed].tobytes()))
    return results


@settings(deadline=None, database=None, derandomize=True)
@given(REPETITIVE_BYTES, st.integers(8, 45), st.integers(1, 3))
def test_suffix_ranks_match_naive_sort(data, depth, n_groups):
    data += data[:20] * 4
    groups = np.array_split(np.arange(len(data) - depth + 1), n_groups)
    keys = [
        (group_index, data[start : start + depth])
        for group_index, group in enumerate(groups)
        for start in group
    ]
    ranks = suffix_ranks(
        data, np.concatenate(groups), np.array([*map(len, groups)]), depth
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(max_size=60), min_size=1, max_size=4),
    st.integers(8, 24),
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    with mock.patch.object(minimizers, "_WINDOWS_AT_ONCE", 50):
        segments = minimizers.split_into_segments(data, offsets, 24, anchor_bytes)
    covered, anchor_by_window = [], {}
    for text_index, segment_start, n_windows, anchor, may_repeat in zip(*segments):
        covered += [
            (text_index, start - offsets[text_index])
            for start in range(segment_start, segment_start + n_windows)
        ]
        windows = {
            data[start : start + 24]
            for start in range(segment_start, segment_start + n_windows)
        }
        assert may_repeat or len(windows) == n_windows
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
    assert covered == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 23)
    ]


def test_remove_repeats_handles_edge_cases_and_boundary_lengths(spark):
    rng = random.Random(7)
    source = generate_text(rng, 400)
    below_threshold = source[:199]
    at_threshold = source[300:500]
    split_passage = source[600:900]
    inner_repeat = source[1000:1300]
    texts = [
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        f"3{at_threshold}3",
        f"4{at_threshold}4",
        f"é{inner_repeat}é è{inner_repeat}è",
    ]
    texts += [split_passage[:150], split_passage[150:], split_passage, "z" * 200]
    rows = make_edge_case_rows() + [
        (100 + index, text, "en") for index, text in enumerate(texts)
    ]
    expected = reference_remove_repeats([row[1] for row in rows], 200)
    assert [len(spans) for spans, _ in expected[-len(texts) :]] == [
        0,
        0,
        1,
        1,
        2,
        0,
        0,
        0,
        0,
    ]
    cleaned = repeats.remove_repeats(
        make_documents_with_conflicting_columns(spark, rows)
    ).select("doc_id", "removed", "kept", "runs")
    assert_same_rows(
        cleaned, [(row[0], *result, "mine") for row, result in zip(rows, expected)]
    )


def test_skewed_buckets_are_repartitioned_with_longer_anchors(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 12)
    texts = [
        f"{generate_text(rng, 9)} {passage[: rng.choice([30, 90])]} {generate_text(rng, 9)}"
        for _ in range(200)
    ]
    texts += texts[:1] * 100
    with (
        session_settings(spark, {"spark.reelkin.rowsPerTask": 160}),
        mock.patch.object(repeats, "_pieces", wraps=repeats._pieces) as split_spy,
    ):
        cleaned = sorted(
            repeats.remove_repeats(make_documents(spark, texts), 40).collect()
        )
    assert [call.args[2] for call in split_spy.call_args_list] == [13, 35, 40]
    assert [(row.removed, row.kept) for row in cleaned] == reference_remove_repeats(
        texts, 40
    )


def test_each_copy_of_a_repartitioned_segment_yields_one_run(spark):
    content = generate_text(random.Random(9), 40).encode()
    rows = [(text_id, content, 1) for text_id in range(20)]
    texts = spark.createDataFrame(rows, "id bigint, content binary, copies bigint")
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 80}):
        runs = repeats._find_repeated_windows(texts, 40, [13, 40])
    assert_same_rows(
        runs,
        repeats._pieces(texts, 40, 13).selectExpr("id", "start", "start + n_windows"),
    )


def test_remove_repeats_handles_empty_corpus_and_rejects_small_windows(spark):
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        repeats.remove_repeats(make_documents(spark, []), 3)


def test_repeated_passages_query_matches_brute_force(spark, small_folder):
    rows = read_stored_rows(small_folder)
    expected = []
    for row, (spans, remaining) in zip(
        rows, reference_remove_repeats([row["text"] for row in rows], 200)
    ):
        n_bytes = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, small_folder), expected)
