"""Tests for the quality rules and classifier. Low-quality samples are deliberately corrupted text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelkin.llm import queries
from reelkin.llm.quality_ranking import (
    PreferenceModel,
    QualityRanking,
    preferences_from_labels,
    rank_by_labels,
)
from reelkin.llm.quality_rules import (
    QualityRules,
    jensen_shannon_distance,
    build_language_profiles,
)
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, session_settings

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id bigint, quality int"

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: " ".join(word for word in text.split() if len(word) > 4),
    lambda text: re.sub("[aeiou]", "3", text),
]


def reference_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def mixed():
    """Generate texts and corrupt every fourth one."""
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randint(200, 600)) for _ in range(160)]
    return [
        text if index % 4 else CORRUPTIONS[index // 4 % 4](text)
        for index, text in enumerate(texts)
    ]


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[0.5, 0.5, 0], [0, 0, 1], [0, 0.5, 0.5]])
    np.testing.assert_allclose(
        jensen_shannon_distance(distributions, distributions[0]), [0, 1, math.sqrt(0.5)]
    )


def test_base_counts_match_reference_for_edge_cases_and_boundary_values(spark):
    boundary_texts = [
        " ".join(["a b c d e"] * 2 + [f"w{n}" for n in range(n_unique)])
        for n_unique in (39, 40)
    ]
    rows = make_edge_case_rows() + [
        (200 + index, text, "en")
        for index, text in enumerate([*boundary_texts, "<a|b> #*$%& @ " * 3])
    ]
    docs = make_documents_with_conflicting_columns(spark, rows)
    results = (
        QualityRules(build_language_profiles(docs))
        .apply(docs)
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in results], [reference_base_counts(*row[:2]) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_language_distance_rejects_corrupted_text_that_passes_base_rules(spark, mixed):
    rng = random.Random(6)
    russian_rows = [
        (500 + index, generate_text(rng, 300, "ru"), lang)
        for index, lang in enumerate(["ru", "ru", "en", None])
    ]
    docs = make_documents(
        spark,
        [
            *mixed,
            *russian_rows,
            (601, "TEN SHORT WORDS ARE FAR TOO FEW TO BE JUDGED", "en"),
        ],
    )
    profiles = build_language_profiles(docs)
    assert set(profiles["en"].words[:6]) == {"th", "er", "on", "an", "re", "he"}
    for row in QualityRules(profiles).apply(docs).collect():
        assert not row.base_failed and row.kept == (
            row.doc_id >= 500 or row.doc_id % 4 > 0
        )
        assert not row.kept or row.nearest_lang == {5: "ru", 6: None}.get(
            row.doc_id // 100, "en"
        )


def test_falls_back_to_base_rules_without_language_profiles(spark):
    rules = QualityRules(build_language_profiles(make_documents(spark, [])))
    assert rules.apply(make_documents(spark, [])).collect() == []
    results = rules.apply(make_documents(spark, ["few", "1 2 3 4 5 6 7 8 9 10"]))
    assert_same_rows(results.select("doc_id", "kept"), [(0, False), (1, True)])


def test_rules_query_matches_reference_counts_and_agrees_with_labels(
    spark, medium_folder
):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_rule_results(spark, medium_folder).collect()
    }
    expected = [
        reference_base_counts(row["doc_id"], row["text"])
        for row in read_stored_rows(medium_folder)
    ]
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in results_by_id.values()], expected
    )
    labeled = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_stored_rows(medium_folder, "labels")
    ]
    assert (
        np.mean(
            [row.kept for quality, row in labeled if quality and not row.base_failed]
        )
        >= 0.99
    )
    assert np.mean([row.kept for quality, row in labeled if not quality]) <= 0.1


def test_preferences_from_labels_limits_pair_count(spark):
    rows = [(doc_id, int(doc_id >= 3)) for doc_id in range(40)] + [
        (0, 0),
        (None, 1),
        (50, None),
        (51, 2),
    ]
    pairs = preferences_from_labels(
        create_local_df(spark, rows, LABEL_SCHEMA), max_labels=10
    ).collect()
    assert {loser for _, loser in pairs} == {0, 1, 2}
    assert (
        len(pairs) == 50
        and len({winner for winner, _ in pairs} & set(range(3, 40))) == 10
    )


def test_preference_model_ranks_unseen_documents_and_filters_by_quantile(spark, mixed):
    docs = make_documents(spark, mixed)
    train_pairs = [
        (corrupted_id + offset, corrupted_id)
        for corrupted_id in range(0, 80, 4)
        for offset in (1, 2)
    ] + [(None, 0), (1, 12345)]
    ranking = QualityRanking(
        docs,
        PreferenceModel.fit(
            docs, create_local_df(spark, train_pairs, "winner bigint, loser bigint")
        ),
    )
    predictions = sorted(ranking.verdicts(0.25).collect())
    assert [row.accepted for row in predictions] == [
        doc_id % 4 > 0 for doc_id in range(len(mixed))
    ]
    strengths = np.sort([row.strength for row in predictions])
    for quantile in (0, 0.1, 0.5, 0.99):
        assert (strengths < ranking.threshold(quantile)).sum() == (
            strengths < strengths[int(quantile * len(mixed))]
        ).sum()
    assert ranking.threshold(1) > strengths[-1]
    assert (
        ranking.share_fitting(
            create_local_df(
                spark, [(n, int(n % 4 > 0)) for n in range(160)], LABEL_SCHEMA
            )
        )
        == 0.25
    )


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, mixed):
    docs = make_documents_with_conflicting_columns(
        spark,
        [(1000 + index, text, "en") for index, text in enumerate(mixed)]
        + make_edge_case_rows(),
    )
    labels = [(1000 + index, int(index % 4 > 0)) for index in range(80)] * 2 + [
        (None, 0),
        (77, 1),
        (0, None),
    ]
    ranking, reject_fraction = rank_by_labels(
        docs, create_local_df(spark, labels, LABEL_SCHEMA)
    )
    predictions = ranking.verdicts(reject_fraction).collect()
    assert (
        len(predictions) == docs.count()
        and all(0 <= row.score <= 1 for row in predictions)
        and reject_fraction > 0.2
    )
    with session_settings(spark, {"spark.reelkin.broadcastBytes": 0}):
        accepted = ranking.accepted(reject_fraction)
        assert accepted.schema == docs.schema
        assert_same_rows(
            accepted.select("doc_id"), [row[:1] for row in predictions if row.accepted]
        )


def test_single_class_labels_accept_all_documents(spark):
    ranking, reject_fraction = rank_by_labels(
        make_documents(spark, ["a", "B!", None]),
        create_local_df(spark, [(0, 1)], LABEL_SCHEMA),
    )
    assert reject_fraction == 0 and all(
        row.accepted for row in ranking.verdicts(reject_fraction).collect()
    )


def test_classifier_query_predicts_held_out_labels(spark, medium_folder):
    predictions_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_folder).collect()
    }
    assert len(predictions_by_id) == len(read_stored_rows(medium_folder))
    assert all(
        row.predicted == (row.score >= 0.3) for row in predictions_by_id.values()
    )
    labeled = [
        (row["quality"], predictions_by_id[row["doc_id"]])
        for row in read_stored_rows(medium_folder, "labels")
    ]
    assert (
        np.mean([row.predicted == quality for quality, row in labeled if row.held_out])
        >= 0.97
    )
