"""Rule-based quality filtering using basic counts and distances from per-language character and word distributions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.documents import (
    Columns,
    compute_text_columns,
    aggregate_counts,
    text_or_empty,
)
from reelkin.llm.kernels.statistics import (
    CHARACTER_CLASSES,
    character_counts,
    sum_class_counts,
    line_counts,
    count_repeated_words,
)
from reelkin.llm.kernels.words import Words
from reelkin.llm.language_id import word_counts
from reelkin.operators.top import top_per_group

COMMON_WORDS = 16

_SHARE_STEPS = 1000
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, nearest_lang string, character_distance double, word_distance double"
)


class LanguageProfile(NamedTuple):
    """A language's distributions over character classes and common ``words``, with a final bin for all other words."""

    character_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def build_language_profiles(
    docs: DataFrame, n_common_words: int = COMMON_WORDS
) -> dict[str, LanguageProfile]:
    """Build a profile from all documents of each non-null ``lang`` that has at least one word.

    Character class frequencies are medians over documents, for robustness to junk. Word ties break lexicographically.
    """

    def bin_frequencies(chunk: pa.RecordBatch) -> Columns:
        counts = character_counts(chunk["text"])
        bins = np.rint(_SHARE_STEPS * _normalize_counts(counts)).astype(np.int32)
        classes = np.broadcast_to(
            np.arange(len(CHARACTER_CLASSES), dtype=np.int32), bins.shape
        )
        return {
            "class": classes.ravel(),
            "share": bins.ravel(),
            "n": np.ones(bins.size, np.int64),
        }

    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    bin_counts = aggregate_counts(
        texts.dropna().where(F.col("text") != ""),
        bin_frequencies,
        "class int, share int",
        per="lang",
    )
    medians = defaultdict(lambda: np.zeros(len(CHARACTER_CLASSES)))
    for lang, index, median in (
        bin_counts.groupBy("lang", "class")
        .agg(F.percentile("share", 0.5, F.col("n")))
        .collect()
    ):
        medians[lang][index] = median

    # The rollup row (null word) holds the language's total count, so it ranks first.
    counts = (
        word_counts(docs)
        .groupingSets([["lang", "word"], ["lang"]], "lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    ranked = defaultdict(list)
    for row in sorted(
        top_per_group(
            counts, ["lang"], [-F.col("n"), "word"], 1 + n_common_words
        ).collect()
    ):
        ranked[row.lang].append(row)
    profiles = {}
    for lang, (total, *common) in ranked.items():
        histogram = np.array(
            [*(row.n for row in common), total.n - sum(row.n for row in common)]
        )
        profiles[lang] = LanguageProfile(
            _normalize_counts(medians[lang]),
            [row.word for row in common],
            _normalize_counts(histogram),
        )
    return profiles


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-9)


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each row's Jensen-Shannon distance to ``reference``, from 0 (identical) to 1 (disjoint)."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((distributions + reference) / 2)
        - (entropy(distributions) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


class Tolerance(NamedTuple):
    """The maximum ``distance`` of a histogram from its reference. Histograms under ``min_length`` items are skipped.

    The limit is relaxed for small samples: n draws over k bins have an expected divergence of about
    (k - 1) / (8 n ln 2) from sampling noise, and ``leeway`` times that is added to the squared limit.
    """

    min_length: int
    distance: float
    leeway: float

    def judge(
        self, counts: np.ndarray, reference: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each histogram's distance (NaN if it has too few items) and the ratio of that distance to its limit."""
        lengths = counts.sum(axis=1)
        distances = np.where(
            lengths < self.min_length,
            np.nan,
            jensen_shannon_distance(_normalize_counts(counts), reference),
        )
        sampling_noise = (len(reference) - 1) / (
            8 * math.log(2) * np.maximum(lengths, 1)
        )
        return distances, np.nan_to_num(distances) / np.sqrt(
            self.distance**2 + self.leeway * sampling_noise
        )


@dataclass(frozen=True)
class QualityRules:
    """Keeps a text if it passes the base rules and both its histograms are within tolerance of one of ``references``.

    The base rules reject texts with fewer than ``min_words`` words (including null or empty texts) or with more than
    ``max_repeat_percent`` of their words in repeated n-grams of ``repeat_window`` words. The ``lang`` column is
    ignored, so missing or incorrect values have no effect. If ``references`` is empty, only the base rules apply.
    """

    references: Mapping[str, LanguageProfile]
    # Characters within a word are correlated, so their sampling noise is higher than for independent draws.
    characters: Tolerance = Tolerance(min_length=100, distance=0.15, leeway=7.0)
    words: Tolerance = Tolerance(min_length=30, distance=0.22, leeway=3.0)
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the base counts, the ``base_failed`` and ``kept`` flags, and the distances from ``nearest_lang``.

        The counts are ``n_words`` (split on whitespace), ``word_chars`` (code points in words), ``n_symbols`` (any of
        ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words``.
        ``character_distance`` and ``word_distance`` are null when the text is too short to evaluate.
        """
        return docs.withColumns(compute_text_columns(self._measure, _METRICS_SCHEMA))

    def _measure(self, texts: pa.Array) -> Columns:
        words = Words.of(texts)
        char_counts = character_counts(texts)
        n_repeated = count_repeated_words(
            words.numbered()[0], words.counts, self.repeat_window
        )
        base_failed = (words.counts < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * words.counts
        )
        nearest, distances, within_tolerance = self._nearest_reference(
            texts, char_counts
        )
        return {
            "n_words": words.counts,
            "word_chars": char_counts.sum(axis=1)
            - sum_class_counts(char_counts, "space", "line_feed"),
            "n_symbols": sum_class_counts(char_counts, "symbol"),
            "n_dup_lines": line_counts(texts)[1],
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": within_tolerance & ~base_failed,
            "nearest_lang": pa.array(
                nearest, pa.string(), mask=np.isnan(distances).all(axis=0)
            ),
            "character_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    def _nearest_reference(
        self, texts: pa.Array, char_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language by distance-to-limit ratio, its two distances, and whether both pass."""
        words = Words.of_letters(texts)
        n_texts = len(texts)
        (word_ids, vocab), doc_indices = words.numbered(), words.owners()
        nearest = np.full(n_texts, None)
        distances = np.full((2, n_texts), np.nan)
        min_ratio = np.full(n_texts, np.inf)
        for lang, profile in sorted(self.references.items()):
            n_bins = len(profile.word_shares)
            bins = (
                pc.index_in(vocab, pa.array(profile.words, vocab.type))
                .fill_null(n_bins - 1)
                .to_numpy()
            )
            histograms = np.bincount(
                doc_indices * n_bins + bins[word_ids], minlength=n_texts * n_bins
            ).reshape(-1, n_bins)
            character_distance, character_ratio = self.characters.judge(
                char_counts, profile.character_shares
            )
            word_distance, word_ratio = self.words.judge(
                histograms, profile.word_shares
            )
            ratio = np.maximum(character_ratio, word_ratio)
            is_nearer = ratio < min_ratio
            nearest[is_nearer], min_ratio[is_nearer] = lang, ratio[is_nearer]
            distances[:, is_nearer] = (
                character_distance[is_nearer],
                word_distance[is_nearer],
            )
        return nearest, distances, (min_ratio <= 1) | (not self.references)
