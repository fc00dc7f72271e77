"""Test the hidden Markov language model against a simple reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelkin.llm import queries
from reelkin.llm.kernels.chains import SEGMENT_TOKENS
from reelkin.llm.language_model import END, HmmParameters, HiddenMarkovModel
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_with_conflicting_columns,
    make_documents,
    lower,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import session_settings

TRAINING_TEXTS = [
    generate_text(random.Random(seed), 150, lang)
    for seed, lang in enumerate(list(SYLLABLES) * 15)
]


def tokenize_text(text):
    return [*split_words(lower(text)), END]


def unigram_scores(texts, training_texts):
    """Return the token count, in-vocabulary token count and unigram log10 probability of each text."""
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = [
        np.array([counts[token] for token in tokenize_text(text)]) for text in texts
    ]
    return [
        (len(n), np.count_nonzero(n), np.log10((n + 0.5) / smoothed_total).sum())
        for n in counts_per_text
    ]


def reference_score(model, text):
    counts = Counter(
        token
        for training_text in TRAINING_TEXTS
        for token in tokenize_text(training_text)
    )
    symbol_ids = {
        token: i
        for i, token in enumerate(model.vocabulary.tokens[: model.vocabulary.n_own])
    }
    class_mass = Counter()
    for token in counts.keys() - symbol_ids.keys():
        class_mass[token.encode()[-1]] += counts[token] + 0.5

    log_alpha = np.log(model.chain.initial)
    for token in tokenize_text(text):
        last_byte = token.encode()[-1]
        in_class_prob = (
            1
            if token in symbol_ids
            else (counts[token] + 0.5) / (class_mass[last_byte] + 0.5)
        )
        log_alpha = log_alpha + np.log(
            model.chain.emissions[:, symbol_ids.get(token, len(symbol_ids) + last_byte)]
            * in_class_prob
        )
        log_alpha = np.logaddexp.reduce(
            log_alpha[:, None] + np.log(model.chain.transitions)
        )
    return np.logaddexp.reduce(log_alpha) / math.log(10)


def fit(spark, n_iterations):
    docs = make_documents_with_conflicting_columns(spark, TRAINING_TEXTS)
    return HiddenMarkovModel.fit(
        docs, 3, n_iterations, symbol_frequency=1e-3, broadcast_frequency=4e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, 3)


def test_scores_match_forward_algorithm_even_with_skewed_unknown_token(spark, model):
    texts = [
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[1].upper(),
        generate_text(random.Random(99), 2000, "ru"),
        "unheard " * 3000,
        "",
        None,
    ]
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 1000}):
        scored = sorted(model.score(make_documents(spark, texts)).collect())
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(model, text) for text in texts]
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored
    )


def test_baum_welch_increases_likelihood_and_keeps_distributions_normalized(
    spark, model
):
    docs = make_documents(spark, TRAINING_TEXTS)
    initial_score, trained_score = (
        sum(row.score for row in hmm.score(docs).collect())
        for hmm in (fit(spark, 0), model)
    )
    assert (
        trained_score
        > initial_score
        > sum(score for _, _, score in unigram_scores(TRAINING_TEXTS, TRAINING_TEXTS))
    )
    for probabilities in model.chain:
        np.testing.assert_allclose(probabilities.sum(axis=-1), 1)


def test_segmented_text_counts_one_start_and_all_transitions():
    rng = np.random.default_rng(0)
    lengths = np.array([3 * SEGMENT_TOKENS + 1, 5, SEGMENT_TOKENS])
    symbols = rng.integers(10, size=lengths.sum())
    params = HmmParameters.from_counts(rng.random((1 + 3 + 10, 3)))
    starts, transitions, emissions = np.split(
        params.expected_counts(symbols, lengths), [1, 4]
    )
    assert (starts.sum(), transitions.sum()) == pytest.approx(
        (len(lengths), (lengths - 1).sum())
    )
    np.testing.assert_allclose(emissions.sum(axis=1), np.bincount(symbols))


def test_fits_and_scores_edge_case_rows(spark):
    docs = make_documents_with_conflicting_columns(spark, make_edge_case_rows())
    texts = [row[1] for row in make_edge_case_rows()]
    training_docs = make_documents(spark, texts[:10])
    scored = HiddenMarkovModel.fit(training_docs, 2, 1).score(docs).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    actual = sorted((row.n_tokens, row.n_known, row.unigram_score) for row in scored)
    np.testing.assert_allclose(actual, sorted(unigram_scores(texts, texts[:10])))
    assert all(-math.inf < row.score < 0 for row in scored)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = HiddenMarkovModel.fit(make_documents(spark, []), n_iterations=1)
    assert model.score(make_documents(spark, [])).collect() == []
    assert model.score(make_documents(spark, ["a b"])).first()[1:5] == pytest.approx(
        (3, 0, 3 * math.log10(1 / 256), 0)
    )


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_folder
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_stored_rows(medium_folder)
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows]
    training_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    scored = sorted(queries.language_model_scores(spark, medium_folder).collect())
    assert [row.held_out for row in scored] == held_out
    assert {row.train_tokens for row in scored} == {
        sum(len(tokenize_text(text)) for text in training_texts)
    }
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in scored]
    np.testing.assert_allclose(
        actual, unigram_scores([text for _, text in rows], training_texts), rtol=1e-12
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
