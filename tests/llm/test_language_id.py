from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from reelkin.llm import queries
from reelkin.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows

MIN_FREQUENCY = 2e-3
LANGUAGES = sorted(SYLLABLES)
TRAINING_ROWS = [
    (doc_id, generate_text(random.Random(doc_id), 400, lang), lang)
    for doc_id, lang in enumerate(LANGUAGES * 3)
]


def features(word):
    """Return the features for each backoff level: the word, then its character n-grams from longest to shortest."""
    padded = f" {word} "
    return [
        [word],
        *(
            [padded[start : start + n] for start in range(len(padded) - n + 1)]
            for n in (4, 3, 2, 1)
        ),
    ]


def reference_prediction(text, least=MIN_FREQUENCY):
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_ROWS:
        for word in regex.findall(r"\p{L}+", training_text):
            for level, level_features in enumerate(features(word)):
                counts[level, lang].update(level_features)

    def get_frequencies(level, feature):
        frequencies = np.array(
            [
                counts[level, lang][feature] / counts[level, lang].total()
                for lang in LANGUAGES
            ]
        )
        return np.where(frequencies >= least, frequencies, least / 10)

    words = regex.findall(r"\p{L}+", text.lower())
    log_scores = np.zeros(len(LANGUAGES))
    for word in words:
        for level, level_features in enumerate(features(word)):
            if known_frequencies := [
                f
                for f in (get_frequencies(level, feature) for feature in level_features)
                if f.max() >= least
            ]:
                log_scores += np.log10(known_frequencies).mean(axis=0)
                break
    return LANGUAGES[log_scores.argmax()], 1 / sum(
        10 ** ((log_scores - log_scores.max()) / math.sqrt(len(words)))
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "zzz zzz", None), (20, None, "en"), (21, "123", "digits")]
    return LanguageIdentifier.fit(
        make_documents_with_conflicting_columns(spark, TRAINING_ROWS + invalid_rows),
        min_frequency=MIN_FREQUENCY,
    )


def test_scores_match_reference_for_known_words_and_each_backoff_level(spark, model):
    texts = [
        "th",
        "Th, SCH—ung!",
        "keitkeitkeitkeit",
        "xßx",
        "тс",
        "漢字",
        "er ст sch",
        "q7w e",
    ]
    for row in model.predict(make_documents(spark, texts)).collect():
        lang, score = reference_prediction(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_retains_singleton_words_and_ngrams_in_large_corpus(spark):
    # Synthetic languages. Each word that distinguishes the first from the second occurs only once.
    training_rows = [
        (1, "the " * 600_000 + "zuzu жж " + "zu" * 30, "en"),
        (2, "zu " * 10 + "zuzuzu", "de"),
    ]
    predictions = LanguageIdentifier.fit(make_documents(spark, training_rows)).predict(
        make_documents(spark, ["zuzu", "ж", "zu" * 30])
    )
    assert [row.lang_pred for row in predictions.collect()] == ["en"] * 3


@pytest.mark.parametrize("broadcast_frequency", [1e-9, 4e-3, 1])
def test_joined_and_broadcast_features_produce_same_scores(spark, broadcast_frequency):
    texts = [
        "th",
        "Th, SCH—ung!",
        "keitkeitkeitkeit",
        "xßx xßx",
        "тс",
        "漢字",
        "q7w e",
        "thschст erber",
        "inein",
    ]
    texts += [
        " ".join(generate_text(random.Random(seed), 3, lang) for lang in LANGUAGES)
        for seed in range(12)
    ]
    model = LanguageIdentifier.fit(
        make_documents(spark, TRAINING_ROWS), broadcast_frequency=broadcast_frequency
    )
    predictions = model.predict(make_documents(spark, texts)).collect()
    assert len(predictions) == len(texts)
    for row in predictions:
        lang, score = reference_prediction(row.text, least=2e-6)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_edge_case_rows_get_language_iff_they_contain_letters(spark, model):
    predictions = model.predict(
        make_documents_with_conflicting_columns(spark, make_edge_case_rows())
    ).collect()
    assert_same_rows([row[:3] for row in predictions], make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert model.predict(make_documents(spark, [])).collect() == []


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(make_documents(spark, []))
    assert model.predict(make_documents(spark, ["some words"])).first()[-2:] == (
        "und",
        0,
    )


def test_identifies_language_of_held_out_documents(spark, medium_folder):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(medium_folder)}
    predictions = queries.predicted_languages(spark, medium_folder).collect()
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )
