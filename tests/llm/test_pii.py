"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.pii.crf import ShapeTagger
from reelkin.llm.pii.examples import generate_synthetic_examples
from reelkin.llm.pii.patterns import PII_KINDS, SPANS_TYPE, pattern_spans
from reelkin.llm.pii.redaction import detect_pii, redact
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    read_stored_rows,
)
from tests.support import assert_same_rows


def reference_spans(text):
    """Find PII spans by running the conventional, unoptimized regexes over the whole text."""

    def extract_digits(matched_text):
        return [int(char) for char in matched_text if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda ip: max(map(int, ip.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda card: 13 <= len(extract_digits(card)) <= 19
            and passes_luhn(extract_digits(card)),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda phone: 9 <= len(extract_digits(phone)) <= 15,
        ),
    ]
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules)
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return ShapeTagger.fit(generate_synthetic_examples(spark))


TEXT_FRAGMENTS = [
    *"a_@.+- ()\né10",
    "b.c",
    "256",
    "0255",
    "1.2",
    ".3.4",
    "4111111111111111",
    "+44 20 7946",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_long_alphanumeric_runs_are_scanned_in_linear_time():
    text = f"{'a' * 500_000}@ {'1' * 500_000} {'0' * 9000}1.2.3.4"
    assert pattern_spans(text) == [("ip", 1_000_003, len(text))]


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, seed=7).collect()
    expected = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    predicted = {
        (index, *span)
        for index, span, _ in tagger.spans(
            pa.array([example.text for example in examples])
        )
    }
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))


def test_tagging_is_consistent_across_a_very_long_line(tagger):
    passage = (
        "so it goes on " * 1250
        + "mail jo [at] example [dot] org or ring (555) 010-4477 today "
    )
    predicted = [
        (span.kind, content)
        for _, span, content in tagger.spans(pa.array([passage * 800]))
    ]
    assert (
        predicted
        == [("email", "jo [at] example [dot] org"), ("phone", "(555) 010-4477")] * 800
    )


def test_redacts_formats_missed_by_patterns_and_preserves_non_pii_numbers(
    spark, tagger
):
    cases = {
        "Écris à zoé.b@exemple.fr, merci": "Écris à [EMAIL], merci",
        "😀 mail jo [at] example [dot] org today": "😀 mail [EMAIL] today",
        "first line\nring (555) 010-4477 or +1 (555) 010-9988.": "first line\nring [PHONE] or [PHONE].",
        "Tel: 0301 2345678 am Abend": "Tel: [PHONE] am Abend",
        "from 2001:db8::8a2e:7 and 192.0.2.17 4111111111111111 on": "from [IP] and [IP] [CARD] on",
        "paid with 4111 1111 1111 1111 twice": "paid with [CARD] twice",
    }
    non_pii_texts = [
        "Version 4.0. came out on 2021-03-04 at 10:15:00 and cost 1,299.00 in 2020",
        "order 4111 1111 1111 1112 or 4111111111111112 is not at 999.1.300.4, see pages 110-125",
        "build=4a111b111c111d111e111f and 555a010b4477 are digests",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    assert [
        row.text
        for row in sorted(redact(make_documents(spark, cases), tagger).collect())
    ] == list(cases.values())


def test_edge_case_rows_without_pii_are_unchanged(spark, tagger):
    docs = make_documents_with_conflicting_columns(spark, make_edge_case_rows())
    assert_same_rows(redact(docs, tagger), docs)
    detections = detect_pii(docs, tagger).select(
        "doc_id", "pattern_spans", "spans", "masked"
    )
    assert_same_rows(
        detections,
        [(doc_id, [], [], text) for doc_id, text, _ in make_edge_case_rows()],
    )
    assert detect_pii(make_documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, ("name", 0, 1), ("ip", None, 2)])]]
)
def test_redaction_falls_back_to_patterns_without_valid_training_data(spark, rows):
    tagger = ShapeTagger.fit(
        create_local_df(spark, rows, f"text string, spans {SPANS_TYPE}")
    )
    assert (
        redact(make_documents(spark, ["a@b.cd (555) 010-4477"]), tagger).first().text
        == "[EMAIL] (555) 010-4477"
    )


def test_pii_query_includes_all_base_spans_and_does_not_flag_clean_documents(
    spark, medium_folder
):
    results_by_id = {
        row.doc_id: row for row in queries.pii_spans(spark, medium_folder).collect()
    }
    for row in read_stored_rows(medium_folder):
        spans, result = reference_spans(row["text"]), results_by_id.pop(row["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert result[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
        assert re.search("[0-9@]", row["text"]) or not result.spans
    assert not results_by_id
