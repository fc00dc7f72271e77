"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

The model stores every word and n-gram of the training texts in DataFrames. Common features are also broadcast to
every task, and the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import (
    from_matrix,
    positions_in_runs,
    run_starts,
    to_lists,
)
from reelkin.llm.documents import (
    Columns,
    compute_text_columns,
    row_key,
    unused_column_name,
    aggregate_counts,
    text_or_empty,
)
from reelkin.llm.kernels.words import (
    GOLDEN_RATIO,
    Words,
    flatten_bytes,
    lookup_indices,
    run_sums,
)
from reelkin.operators.skew import disable_broadcast, salted_join
from reelkin.sources.scratch import materialize_with_cleanup, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Minimum relative frequency, among a language's words or n-grams of one length, for a feature to be broadcast. At most
# 1 / threshold features per group can qualify.
BROADCAST_FREQUENCY = 2e-6

_MAX_BROADCAST_WORD_LENGTH = 48
# A feature missing from a language is treated as this many times rarer than the frequency floor.
_ABSENCE_PENALTY = 10
# Every language has features this rare, even if its training set is too small to contain them.
_RARE_FREQUENCY = 2e-6
_WHOLE_WORD = 0
_NGRAM_KEY = ["length", "gram"]


def word_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``word``, a lowercased run of letters, per non-null ``lang``."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words, n = pc.value_counts(Words.of_letters(batch["text"]).strings()).flatten()
        return {"word": words, "n": n}

    texts = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    return aggregate_counts(texts, count_words, "word string", per="lang")


def _character_ngrams(
    words: pa.Array, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes of the space-padded words and their word indices, for n from 1 to ``max_length``."""
    space = pa.scalar(" ", words.type)
    padded = pc.binary_join_element_wise(space, space, words)
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(max_length):
        hashes = (hashes[:-1] + code_points[offset:]) * GOLDEN_RATIO
        in_same_word = word_ids[offset:] == word_ids[: len(hashes)]
        yield hashes[in_same_word].view(np.int64), word_ids[offset:][in_same_word]


def _ngram_counts(words: DataFrame, max_length: int) -> DataFrame:
    """Derive n-gram counts from word counts, so that each word is split once regardless of its frequency."""

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        parts = []
        for length, (hashes, word_ids) in enumerate(
            _character_ngrams(batch["text"], max_length), 1
        ):
            codes, ngrams = pd.factorize(hashes)
            counts = np.bincount(codes, batch["n"].to_numpy()[word_ids]).astype(
                np.int64
            )
            parts.append((np.full(len(ngrams), length, np.int32), ngrams, counts))
        return dict(zip(("length", "gram", "n"), map(np.concatenate, zip(*parts))))

    return aggregate_counts(
        words.withColumnRenamed("word", "text"),
        count_ngrams,
        "length int, gram bigint",
        per="lang",
    )


def _scored(counts: DataFrame, min_frequency: float) -> DataFrame:
    """Convert materialized counts to a relative ``frequency`` per ``lang`` and ``length``, and add a ``score``.

    The score is the log10 frequency relative to that of a missing feature. Rows below ``min_frequency`` are dropped.
    """
    totals = materialize(
        counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    )
    frequency_floor = (
        F.lit(min_frequency)
        if min_frequency
        else F.least(1 / F.max("total"), F.lit(_RARE_FREQUENCY))
    )
    totals = totals.join(
        totals.groupBy("length").agg(frequency_floor.alias("rarest")), "length"
    )
    frequency = F.col("n") / F.col("total")
    score = F.log10(frequency * _ABSENCE_PENALTY / F.col("rarest")).cast("float")
    # Safe to broadcast: one row per language and n-gram length.
    joined = counts.join(
        F.broadcast(counts.sparkSession.createDataFrame(totals.toArrow())),
        ["lang", "length"],
    )
    scored = joined.where(frequency >= min_frequency).withColumns(
        {"frequency": frequency, "score": score}
    )
    return scored.drop("n", "total", "rarest")


def _collect_common_features(
    scored: DataFrame, keys: list[str], is_common: Column
) -> pa.Table:
    """Collect all rows of the features that are common in at least one language, even if rare in the others."""
    return (
        scored.join(
            F.broadcast(scored.where(is_common).select(keys)), keys, "left_semi"
        )
        .drop("frequency")
        .toArrow()
    )


class _FrequencyTable(NamedTuple):
    """Sparse score table. Feature i has ``n_entries[i]`` (language, score) entries, starting at ``starts[i]``."""

    features: pd.Index
    starts: np.ndarray
    n_entries: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, feature_col: str, languages: list[str]
    ) -> _FrequencyTable:
        table = table.sort_by(feature_col)
        codes, features = pd.factorize(table[feature_col].to_numpy())
        n_entries = np.bincount(codes)
        language_ids = pd.Index(languages).get_indexer(table["lang"].to_numpy())
        int32_arrays = (
            values.astype(np.int32)
            for values in (run_starts(n_entries), n_entries, language_ids)
        )
        return cls(
            pd.Index(features, dtype=features.dtype),
            *int32_arrays,
            table["score"].to_numpy().astype(np.float32),
        )

    def add_scores(
        self, sums: np.ndarray, feature_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Add known feature scores to each word's column of ``sums`` in place. Return the number of matches per word."""
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        n_entries = self.n_entries[feature_ids]
        entries = np.repeat(self.starts[feature_ids], n_entries) + positions_in_runs(
            n_entries
        )
        flat_indices = np.ravel_multi_index(
            (self.languages[entries], np.repeat(word_ids, n_entries)), sums.shape
        )
        np.add.at(sums.ravel(), flat_indices, self.scores[entries].astype(float))
        return np.bincount(word_ids, minlength=sums.shape[1])


class _CommonFeatures(NamedTuple):
    """The broadcast part of the model. Computes score ``sums`` per language and lists unmatched features in ``rare``."""

    n_languages: int
    words: _FrequencyTable
    grams: list[_FrequencyTable]

    def word_sums(self) -> dict[str, Column]:
        """Sum the scores of the common words in ``text``."""
        return compute_text_columns(
            self._sum_words,
            "sums array<double>, n_words bigint, has_letter boolean, rare array<string>",
        )

    def gram_sums(self) -> dict[str, Column]:
        """Sum the scores of the ``n_known`` common n-grams of the word in ``text``, at the longest matching ``length``.

        Shorter n-grams cannot affect the score, so they are omitted from ``rare``.
        """
        schema = "sums array<double>, length int, n_known bigint, rare array<struct<length: int, gram: bigint>>"
        return compute_text_columns(self._sum_grams, schema)

    def _sum_words(self, texts: pa.Array) -> Columns:
        words = Words.of_letters(texts)
        (codes, distinct), text_ids = words.numbered(), words.owners()
        scores = np.zeros((self.n_languages, len(distinct)))
        feature_ids = lookup_indices(self.words.features, distinct)
        is_rare = (
            self.words.add_scores(scores, feature_ids, np.arange(len(distinct))) == 0
        )[codes]
        sums = np.array(
            [np.bincount(text_ids, row[codes], len(texts)) for row in scores], float
        )
        return {
            "sums": from_matrix(sums.T),
            "n_words": words.counts,
            "has_letter": pc.match_substring_regex(texts, r"\p{L}"),
            "rare": to_lists(
                distinct.take(codes[is_rare]).cast(pa.string()),
                run_sums(is_rare, words.counts),
            ),
        }

    def _sum_grams(self, words: pa.Array) -> Columns:
        sums = np.zeros((self.n_languages, len(words)))
        n_known = np.zeros(len(words), np.int64)
        backoff_lengths = np.zeros(len(words), np.int32)
        unmatched = []
        for length, (hashes, word_ids) in reversed(
            list(enumerate(_character_ngrams(words, len(self.grams)), 1))
        ):
            table = self.grams[length - 1]
            needs_backoff = n_known == 0
            hashes, word_ids = (
                hashes[needs_backoff[word_ids]],
                word_ids[needs_backoff[word_ids]],
            )
            feature_ids = table.features.get_indexer(hashes)
            backoff_lengths[needs_backoff] = length
            n_known += table.add_scores(sums, feature_ids, word_ids)
            unmatched.append(
                [
                    values[feature_ids < 0]
                    for values in (word_ids, backoff_lengths[word_ids], hashes)
                ]
            )
        word_ids, *key_arrays = map(np.concatenate, zip(*unmatched))
        by_word = pa.StructArray.from_arrays(key_arrays, _NGRAM_KEY).take(
            np.argsort(word_ids, kind="stable")
        )
        rare = to_lists(by_word, np.bincount(word_ids, minlength=len(words)))
        return {
            "sums": from_matrix(sums.T),
            "length": backoff_lengths,
            "n_known": n_known,
            "rare": rare,
        }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier that scores each in-vocabulary word by its log frequency in every language.

    An out-of-vocabulary word gets the mean score of its known n-grams, at the longest length that has a match.
    """

    languages: list[str]
    words: DataFrame
    grams: DataFrame
    common: _CommonFeatures

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_ngram_length: int = MAX_NGRAM_LENGTH,
        min_frequency: float = 0.0,
        broadcast_frequency: float = BROADCAST_FREQUENCY,
    ) -> LanguageIdentifier:
        """Fit the model on all ``docs`` with a non-null ``lang``.

        All words and n-grams of a language are kept, unless ``min_frequency`` is set to prune the rare ones.
        ``broadcast_frequency`` affects only the query plan, not the scores.
        """
        if (
            max_ngram_length < 1
            or not 0 <= min_frequency < 1
            or not 0 < broadcast_frequency <= 1
        ):
            raise ValueError(
                "N-grams have at least one character, and frequencies lie between 0 and 1"
            )
        counts = materialize_with_cleanup(docs.sparkSession, lambda: word_counts(docs))
        languages = sorted(
            lang for (lang,) in counts.select("lang").distinct().collect()
        ) or [UNDETERMINED]
        words = _scored(counts.withColumn("length", F.lit(_WHOLE_WORD)), min_frequency)
        ngrams = _scored(
            materialize(_ngram_counts(counts, max_ngram_length)), min_frequency
        )

        is_common = F.col("frequency") >= broadcast_frequency
        common_words = _collect_common_features(
            words,
            ["word"],
            is_common & (F.length("word") <= _MAX_BROADCAST_WORD_LENGTH),
        )
        common_ngrams = _collect_common_features(ngrams, _NGRAM_KEY, is_common)
        by_length = [
            common_ngrams.filter(pc.equal(common_ngrams["length"], n))
            for n in range(1, max_ngram_length + 1)
        ]
        ngram_tables = [
            _FrequencyTable.of(table, "gram", languages) for table in by_length
        ]
        common = _CommonFeatures(
            len(languages),
            _FrequencyTable.of(common_words, "word", languages),
            ngram_tables,
        )
        return cls(
            languages,
            words.drop("length", "frequency"),
            ngrams.drop("frequency"),
            common,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language with the highest total word score, and a confidence ``score`` from 0 to 1.

        The confidence is a softmax over the totals, with the square root of the word count as its temperature because
        words are not independent. Ties are broken alphabetically. Texts without letters get ``und`` with score 0, as do
        all texts if the model is empty. Predictions are joined back to the input on ``doc_id`` and ``text``.
        """
        key_col = unused_column_name(docs, "key")
        result_col = unused_column_name(docs, "found")
        predictions = materialize_with_cleanup(
            docs.sparkSession, lambda: self._verdicts(docs)
        ).select(F.struct("*").alias(result_col))
        # Precompute the join key so that the text column is shuffled only if the caller selects it.
        keyed = docs.withColumn(key_col, row_key())
        joined = keyed.join(
            disable_broadcast(predictions),
            F.col(key_col) == F.col(result_col)["key"],
            "left",
        )
        return joined.withColumns(
            {name: F.col(result_col)[name] for name in ("lang_pred", "score")}
        ).drop(key_col, result_col)

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        features = _materialize_features(
            docs.select(row_key().alias("key"), "text"), self.common.word_sums(), "row"
        )
        joined = salted_join(
            features.select("row", F.explode("rare").alias("word")),
            self.words,
            ["word"],
            "left",
        )
        is_unknown = F.col("lang").isNull()
        rare = materialize(
            joined.select(
                "row", "lang", "score", F.when(is_unknown, F.col("word")).alias("text")
            )
        )
        known = rare.where(~is_unknown).select("row", self._in_own_language())
        partial_sums = (
            features.select("row", "sums")
            .union(known)
            .union(self._backoff(rare.where(is_unknown)))
        )
        totals = features.drop("sums").join(
            disable_broadcast(partial_sums.groupBy("row").agg(self._summed())), "row"
        )

        max_sum = F.array_max("sums")
        temperature = F.sqrt(F.greatest("n_words", F.lit(1)))
        normalizer = F.aggregate(
            "sums",
            F.lit(0.0),
            lambda acc, x: acc + F.pow(10, (x - max_sum) / temperature),
        )
        top_language = F.element_at(
            F.lit(self.languages), F.array_position("sums", max_sum).cast("int")
        )
        predicted = F.when(F.col("has_letter"), top_language).otherwise(UNDETERMINED)
        score = F.when(predicted == UNDETERMINED, 0.0).otherwise(1 / normalizer)
        return totals.select(
            "key", predicted.alias("lang_pred"), score.alias("score")
        ).dropDuplicates(["key"])

    def _backoff(self, unknown_words: DataFrame) -> DataFrame:
        """Return the n-gram backoff scores that each unknown word occurrence (``row``, ``text``) adds to ``sums``."""
        occurrences = _materialize_features(
            unknown_words.select("row", "text"), self.common.gram_sums(), "use"
        )
        ngrams = (
            self.grams.select(*_NGRAM_KEY, self._in_own_language())
            .groupBy(_NGRAM_KEY)
            .agg(self._summed())
        )
        rare = salted_join(
            occurrences.select("row", "use", F.inline("rare")), ngrams, _NGRAM_KEY
        ).drop("gram")
        known = (
            occurrences.where(F.col("n_known") > 0)
            .drop("rare")
            .unionByName(rare.withColumn("n_known", F.lit(1)))
        )
        by_length = known.groupBy("row", "use", "length").agg(
            self._summed(), F.sum("n_known").alias("n_known")
        )
        means = F.transform("sums", lambda x: x / F.col("n_known"))
        return (
            by_length.groupBy("row", "use")
            .agg(F.max_by(means, "length").alias("sums"))
            .drop("use")
        )

    def _in_own_language(self) -> Column:
        scores = [
            F.when(F.col("lang") == lang, F.col("score")).otherwise(0.0)
            for lang in self.languages
        ]
        return F.array(scores).alias("sums")

    def _summed(self) -> Column:
        return F.array(
            [F.sum(F.col("sums")[i]) for i in range(len(self.languages))]
        ).alias("sums")


def _materialize_features(
    df: DataFrame, features: dict[str, Column], id_col: str
) -> DataFrame:
    """Replace ``text`` with its features and a row ID, materialized so that task retries cannot change the IDs."""
    return materialize(
        df.withColumns(features)
        .drop("text")
        .withColumn(id_col, F.monotonically_increasing_id())
    )
