"""Test multi-pattern search and benchmark contamination detection against brute-force and SQL references."""

from __future__ import annotations

import random
import re
from unittest import mock

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import decontamination, queries
from reelkin.llm.decontamination import drop_contaminated, detect_contamination
from reelkin.llm.kernels.wu_manber import WuManber
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, session_settings

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_contamination(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 90), max_size=12), st.randoms(use_true_random=True))
def test_wu_manber_finds_all_pattern_occurrences(lengths, rng):
    text = b"".join(rng.choices([b"a", b"b", b"\x00", b"ab" * 20], k=200))
    starts = np.array(
        [rng.randrange(len(text) - length + 1) for length in lengths], np.int64
    )
    patterns = [text[start : start + length] for start, length in zip(starts, lengths)]
    matcher = WuManber(text, starts, starts + np.array(lengths, np.int64))
    for haystack in (text, text[:5], b""):
        offsets = range(len(haystack))
        expected = [
            (offset, i)
            for offset in offsets
            for i, pattern in enumerate(patterns)
            if haystack.startswith(pattern, offset)
        ]
        assert sorted(matcher.occurrences(haystack)) == expected


@pytest.mark.parametrize(("broadcast_bytes", "in_parts"), [(1 << 26, False), (0, True)])
def test_detects_contamination_in_edge_cases_with_broadcast_or_salted_join(
    spark, broadcast_bytes, in_parts
):
    rng = random.Random(9)
    item_words = [f"w{i}" for i in range(14)]
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[2:12])),
        (10, "two words"),
        (None, "Straße"),
        (None, None),
    ]
    items += [(11, "..."), (12, "same line " * 6)] * 2 + [
        (20 + i, generate_text(rng, 40)) for i in range(25)
    ]
    texts = [
        "; ".join(item_words).upper(),
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        "x" + " ".join(item_words[:10]),
        "two wordsé",
    ]
    texts += [f"{generate_text(rng, 30)} {items[-1][1]} {generate_text(rng, 30)}"]
    rows = make_edge_case_rows() + [
        (100 + i, text, "en") for i, text in enumerate(texts)
    ]
    docs = make_documents_with_conflicting_columns(spark, rows)
    benchmark = create_local_df(spark, items, BENCHMARK_SCHEMA)
    expected = [
        (row[0], *findings)
        for row, findings in zip(
            rows, reference_contamination([row[1] for row in rows], items)
        )
    ]
    assert [row[-1] for row in expected[-6:]] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]

    with (
        session_settings(spark, {"spark.reelkin.broadcastBytes": broadcast_bytes}),
        mock.patch.object(
            decontamination, "salted_join", wraps=decontamination.salted_join
        ) as salted_join_spy,
    ):
        actual = detect_contamination(docs, benchmark).select(
            "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
        )
        clean_docs = drop_contaminated(docs, benchmark)
    assert salted_join_spy.called == in_parts and clean_docs.columns == docs.columns
    assert_same_rows(actual, expected)
    expected_clean = [
        row for row, (*_, contaminated) in zip(rows, expected) if not contaminated
    ]
    assert_same_rows(clean_docs.select("doc_id", "text", "lang"), expected_clean)


def test_repeated_ngram_in_long_text_reports_all_matching_items(spark):
    benchmark = create_local_df(
        spark,
        [(item_id, "0 " * 100 + f"answer{item_id}") for item_id in range(500)],
        BENCHMARK_SCHEMA,
    )
    actual = detect_contamination(
        make_documents(spark, ["0 " * 50_000, "0 " * 9 + "answer7"]), benchmark
    )
    expected = [(0, 50_000, sorted(map(str, range(500)))), (1, 10, ["7"])]
    assert_same_rows(
        actual.selectExpr("doc_id", "size(hit_words)", "item_ids"), expected
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        not detect_contamination(
            make_documents(spark, ["a text"]),
            create_local_df(spark, [], BENCHMARK_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert (
        detect_contamination(
            make_documents(spark, []),
            create_local_df(spark, [(1, "an item")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, medium_folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{medium_folder}/{name}.parquet'"
        )
    result = queries.benchmark_overlap(spark, medium_folder)
    expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL)
    assert (
        result.columns == list(expected.columns)
        and result.filter("contaminated").count() > 0
    )
    assert_same_rows(result, expected.fetchall())
