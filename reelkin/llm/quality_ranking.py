"""A quality classifier trained on pairwise document preferences (Bradley and Terry 1952).

A document's *strength* is a linear function of its text features. The probability that it is preferred to another is
the logistic function of their difference in strength. A quantile of the corpus's strengths is the acceptance threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import flatten_values, from_matrix
from reelkin.llm.documents import compute_text_columns, row_key, unused_column_name
from reelkin.llm.kernels.optimize import minimize
from reelkin.llm.kernels.statistics import (
    character_counts,
    line_counts,
    factorize_rows,
    count_repeated_words,
)
from reelkin.llm.kernels.words import WHITESPACE_SPLIT_TABLE, Words, run_sums
from reelkin.operators.skew import skew_join
from reelkin.operators.top import top_overall
from reelkin.settings import SEED
from reelkin.sources.scratch import materialize

MAX_LABELS = 10_000
MAX_PAIRS = 50_000
PASS_SCORE = 0.3

_PAIRS_PER_DOC = 5
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24

# Strengths are quantized to 1 / _STEPS and clipped to +/- _MAX_STRENGTH to bound the size of their exact histogram.
_STEPS = 256
_MAX_STRENGTH = 128


def text_features(texts: pa.Array) -> np.ndarray:
    """Return per-text features: character class, word size and repeat ratios, their square roots, and log lengths."""
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE.lower())
    char_counts = character_counts(texts)
    word_ids = words.numbered()[0]
    word_sizes = words.ends - words.starts
    doc_word_ids = factorize_rows(words.owners(), word_ids)
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(char_counts.sum(axis=1), 1)
    n_lines, n_duplicate_lines = line_counts(texts)
    word_features = [
        word_sizes <= _SHORT_WORD_BYTES,
        word_sizes >= _LONG_WORD_BYTES,
        1 - 1 / np.bincount(doc_word_ids)[doc_word_ids],
        np.diff(doc_word_ids, prepend=-1) == 0,
    ]
    ratios = np.column_stack(
        [
            char_counts / n_characters[:, None],
            *(run_sums(values, words.counts) / n_words for values in word_features),
            count_repeated_words(word_ids, words.counts, _REPEAT_WINDOW) / n_words,
            n_duplicate_lines / np.maximum(n_lines, 1),
        ]
    )
    log_lengths = np.log(
        np.column_stack(
            [n_words, n_characters / n_words, n_words / np.maximum(n_lines, 1)]
        )
    )
    return np.hstack([ratios, np.sqrt(ratios), log_lengths])


def preferences_from_labels(
    labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = SEED
) -> DataFrame:
    """Build (``winner``, ``loser``) pairs of ``doc_id``, preferring ``quality`` 1 to 0. Other labels are ignored.

    At most ``max_labels`` documents per class are sampled by ID hash. Each majority-class document is paired with a
    few minority-class documents in round-robin order.
    """

    def sample_ids(quality: int, name: str) -> DataFrame:
        ids = (
            labels.filter(F.col("quality") == quality)
            .select(F.col("doc_id").alias(name))
            .dropna()
            .distinct()
        )
        return materialize(
            top_overall(ids, [F.xxhash64(F.lit(seed), name), name], max_labels)
        )

    samples = [sample_ids(1, "winner"), sample_ids(0, "loser")]
    (n_minority, minority), (_, majority) = sorted(
        ((df.count(), df) for df in samples), key=lambda item: item[0]
    )
    pair_index = F.explode(
        F.sequence(
            F.col("rank") * _PAIRS_PER_DOC, (F.col("rank") + 1) * _PAIRS_PER_DOC - 1
        )
    )
    assigned = majority.withColumn("turn", pair_index).withColumn(
        "rank", F.col("turn") % max(n_minority, 1) + 1
    )
    return assigned.join(F.broadcast(minority), "rank").select("winner", "loser")


@dataclass(frozen=True)
class PreferenceModel:
    """A linear Bradley-Terry model where strength is ``(features - center) @ weights``."""

    center: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        reg: float = 1e-3,
        seed: int = SEED,
    ) -> PreferenceModel:
        """Minimize the logistic loss on feature differences over at most ``max_pairs`` pairs, sampled by hash.

        Pairs with a null or unknown ID are skipped. If no pairs remain, all strengths are 0. When several documents
        share an ID, the lexicographically smallest feature vector is used.
        """
        valid = preferences.select("winner", "loser").dropna()
        pairs = materialize(
            valid.orderBy(F.xxhash64(F.lit(seed), "winner", "loser")).limit(max_pairs)
        )
        paired_ids = F.broadcast(
            pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
        )
        columns = compute_text_columns(
            lambda texts: {"features": from_matrix(text_features(texts))},
            "features array<double>",
        )
        featurized = (
            docs.select("doc_id", "text")
            .join(paired_ids, "doc_id", "left_semi")
            .withColumns(columns)
        )
        sample = (
            featurized.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )

        n_features = text_features(pa.array([""])).shape[1]
        features = flatten_values(sample["features"]).reshape(-1, n_features)
        row_by_id = {
            doc_id: row for row, doc_id in enumerate(sample["doc_id"].to_pylist())
        }
        row_pairs = [
            [row_by_id[doc_id] for doc_id in pair]
            for pair in sorted(pairs.collect())
            if row_by_id.keys() >= set(pair)
        ]
        if not row_pairs:
            return cls(np.zeros(n_features), np.zeros(n_features))
        winners, losers = np.array(row_pairs).T
        # Floor the scale so that low-variance features do not get very large weights.
        scale = np.maximum(features.std(axis=0), 0.05)
        differences = (features[winners] - features[losers]) / scale

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = differences @ weights
            error_probs = np.exp(-np.logaddexp(0, margins))
            loss = np.logaddexp(0, -margins).mean() + reg / 2 * weights @ weights
            return loss, reg * weights - error_probs @ differences / len(margins)

        return cls(
            features.mean(axis=0), minimize(loss_and_gradient, n_features) / scale
        )

    def strength(self) -> Column:
        """Return a column expression that computes the strength of ``text``."""

        def compute_strength(texts: pa.Array) -> dict[str, np.ndarray]:
            raw_strength = ((text_features(texts) - self.center) * self.weights).sum(
                axis=1
            )
            return {
                "strength": np.rint(
                    np.clip(raw_strength, -_MAX_STRENGTH, _MAX_STRENGTH) * _STEPS
                )
                / _STEPS
            }

        return compute_text_columns(compute_strength, "strength double")["strength"]


class QualityRanking:
    """Ranks ``docs`` by model strength and rejects a given fraction, starting from the lowest ranked."""

    def __init__(self, docs: DataFrame, model: PreferenceModel) -> None:
        self._docs = docs
        self._ranked = materialize(
            docs.select(row_key().alias("row"), model.strength().alias("strength"))
        )
        histogram = (
            self._ranked.groupBy("strength").count().toArrow().sort_by("strength")
        )
        self._levels = histogram["strength"].to_numpy()
        self._n_weaker = np.append(0, np.cumsum(histogram["count"]))
        self._n_docs = max(int(self._n_weaker[-1]), 1)

    def threshold(self, reject_fraction: float) -> float:
        """Return the exact quantile cutoff, midway between the rejected and accepted strengths. Ties are all kept."""
        if not 0 <= reject_fraction <= 1:
            raise ValueError("The share to reject is from 0 to 1")
        levels = self._levels if len(self._levels) else np.zeros(1)
        thresholds = np.concatenate(
            [levels[:1] - 1, (levels[:-1] + levels[1:]) / 2, levels[-1:] + 1]
        )
        return float(
            thresholds[
                np.searchsorted(self._n_weaker / self._n_docs, reject_fraction, "right")
                - 1
            ]
        )

    def share_fitting(self, labels: DataFrame) -> float:
        """Return the reject fraction that misclassifies the fewest labels (the middle on ties), or 0 without labels."""
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
        )
        labeled = skew_join(
            self._ranked.select("row.doc_id", "strength"),
            materialize(valid_labels),
            "doc_id",
        )
        net_counts = (
            labeled.groupBy("strength")
            .agg(F.sum(2 * F.col("quality") - 1).alias("harm"))
            .toArrow()
        )
        error_deltas = np.zeros(len(self._levels) + 1)
        error_deltas[
            1 + np.searchsorted(self._levels, net_counts["strength"].to_numpy())
        ] = net_counts["harm"].to_numpy()
        errors = np.cumsum(error_deltas)
        best = np.flatnonzero(errors == errors.min())
        if best[0] == 0:
            return 0.0
        midpoint = (
            self._levels[best[0] - 1]
            + self._levels[min(best[-1], len(self._levels) - 1)]
        ) / 2
        return (
            self._n_weaker[best[self._levels[best - 1] <= midpoint][-1]] / self._n_docs
        )

    def verdicts(
        self, reject_fraction: float, pass_score: float = PASS_SCORE
    ) -> DataFrame:
        """Return only ``doc_id``, ``strength``, ``score`` and ``accepted`` for each document.

        The score is the logistic function of the strength, shifted so that the threshold maps to ``pass_score``.
        """
        shift = math.log(pass_score / (1 - pass_score)) - self.threshold(
            reject_fraction
        )
        score = 1 / (1 + F.exp(-shift - F.col("strength")))
        scored = self._ranked.select("row.doc_id", "strength", score.alias("score"))
        return scored.withColumn("accepted", F.col("score") >= pass_score)

    def accepted(self, reject_fraction: float) -> DataFrame:
        """Return the original rows of ``docs`` that ``verdicts`` accepts."""
        key = unused_column_name(self._docs, "row")
        rejected = self._ranked.filter(
            F.col("strength") < self.threshold(reject_fraction)
        ).select(F.col("row").alias(key))
        keyed = self._docs.withColumn(key, row_key())
        n_rejected = math.ceil(reject_fraction * self._n_docs)
        return skew_join(
            keyed,
            rejected.distinct(),
            key,
            "left_anti",
            table_rows=n_rejected,
            row_bytes=128,
        ).drop(key)


def rank_by_labels(docs: DataFrame, labels: DataFrame) -> tuple[QualityRanking, float]:
    """Fit a ranking of ``docs`` to their ``quality`` labels and return it with the best-fitting reject fraction."""
    ranking = QualityRanking(
        docs, PreferenceModel.fit(docs, preferences_from_labels(labels))
    )
    return ranking, ranking.share_fitting(labels)
