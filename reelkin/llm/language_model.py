"""Text scoring with a hidden Markov language model (HMM) trained on the corpus using Baum-Welch.

Texts are split on whitespace, ASCII-lowercased and terminated with an end token. The hidden states emit *symbols*.
Each frequent token has a dedicated symbol. Other tokens map to a class symbol based on their last byte, with a
within-class probability proportional to their smoothed corpus count. This keeps the HMM parameters small, while the
counts cover every token in the corpus and are stored in a DataFrame.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import (
    flatten_values,
    from_matrix,
    pack,
    run_starts,
    to_lists,
    unpack,
)
from reelkin.llm.documents import (
    Columns,
    compute_text_columns,
    aggregate_counts,
    text_or_empty,
)
from reelkin.llm.kernels.batches import text_chunk_slices
from reelkin.llm.kernels.chains import SegmentedLayout, forward_backward, scaled_forward
from reelkin.llm.kernels.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    flatten_bytes,
    lookup_indices,
    run_sums,
)
from reelkin.operators.skew import disable_broadcast, salted_join
from reelkin.sources.scratch import materialize

N_STATES = 8
N_ITERATIONS = 4
SMOOTHING = 0.5

# Minimum relative frequencies for a training token to get a dedicated symbol and to have its count broadcast,
# respectively. At most 1 / threshold tokens can qualify.
SYMBOL_FREQUENCY = 2e-5
BROADCAST_FREQUENCY = 5e-7

END = "\n"

_N_CLASSES = 256
_MAX_TOKEN_LENGTH = 33
_TOKENS_PER_CHUNK = 300_000
# Emission smoothing: every state gets this fraction of (symbol count + 1), so that no text has zero probability.
_SHARED_EMISSIONS = 1e-3


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the token codes, the distinct tokens they index, and the token count per text. Long words are hashed."""
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE.lower())
    codes, distinct = words.numbered()
    is_long = pc.greater(pc.binary_length(distinct), _MAX_TOKEN_LENGTH)
    digests = [
        " " + hashlib.sha256(word.encode()).hexdigest()[:32]
        for word in distinct.filter(is_long).to_pylist()
    ]
    if digests:
        distinct = pc.replace_with_mask(
            distinct, is_long, pa.array(digests, distinct.type)
        )
    codes_with_end = np.insert(codes, np.cumsum(words.counts), len(distinct))
    return (
        codes_with_end,
        pa.concat_arrays([distinct, pa.array([END], distinct.type)]),
        words.counts + 1,
    )


def token_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``token``."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        codes, distinct, _ = _tokenize(batch["text"])
        return {"token": distinct, "n": np.bincount(codes)}

    return aggregate_counts(
        docs.select(text_or_empty().alias("text")), count_tokens, "token string"
    )


def _log_normalizer(
    n_tokens: np.ndarray | int, n_distinct: np.ndarray | int
) -> np.ndarray:
    """Return the log10 of the total smoothed count, including one unknown token."""
    return np.log10(n_tokens + SMOOTHING * (n_distinct + 1))


class Vocabulary(NamedTuple):
    """Corpus totals and the common ``tokens`` by descending count. The first ``n_own`` have dedicated symbols."""

    tokens: pd.Index
    counts: np.ndarray
    n_own: int
    class_log_mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls, counts: DataFrame, symbol_frequency: float, broadcast_frequency: float
    ) -> Vocabulary:
        n_tokens, n_distinct = counts.agg(F.sum("n"), F.count("*")).fillna(0).first()
        # Tokens seen once always map to class symbols, so that the HMM learns the rate of unseen tokens.
        min_symbol_count = max(2, math.ceil(symbol_frequency * n_tokens))
        is_common = F.col("n") >= min(
            min_symbol_count, max(2, broadcast_frequency * n_tokens)
        )
        common = (
            counts.where(is_common)
            .toArrow()
            .sort_by([("n", "descending"), ("token", "ascending")])
        )
        last_byte = F.substring(F.col("token").cast("binary"), -1, 1)
        class_totals = np.zeros((_N_CLASSES, 2))
        by_class = (
            counts.where(F.col("n") < min_symbol_count)
            .groupBy(last_byte)
            .agg(F.sum("n"), F.count("*"))
        )
        for (byte,), *totals in by_class.collect():
            class_totals[byte] = totals
        tokens = pd.Index(common["token"].to_numpy(), dtype=object)
        n = common["n"].to_numpy()
        return cls(
            tokens,
            n,
            int((n >= min_symbol_count).sum()),
            _log_normalizer(*class_totals.T),
            n_tokens,
            n_distinct,
        )

    @property
    def n_symbols(self) -> int:
        return self.n_own + _N_CLASSES

    def encoding(self) -> dict[str, Column]:
        """Encode ``text`` as packed ``symbols``, and sum its tokens' log counts and within-class log probabilities.

        Both sums exclude the log counts of the tokens listed in ``rare``.
        """
        schema = "symbols binary, n_tokens bigint, log_counts double, log_in_classes double, rare array<string>"
        return compute_text_columns(self._encode, schema)

    def _encode(self, texts: pa.Array) -> Columns:
        codes, distinct, lengths = _tokenize(texts)
        token_ids, (data, offsets) = lookup_indices(
            self.tokens, distinct
        ), flatten_bytes(distinct)
        classes = np.frombuffer(data, np.uint8)[offsets[1:] - 1].astype(np.int64)
        is_symbol = (token_ids >= 0) & (token_ids < self.n_own)
        is_rare = (token_ids < 0)[codes]
        log_counts = np.zeros(len(distinct))
        log_counts[token_ids >= 0] = np.log10(
            self.counts[token_ids[token_ids >= 0]] + SMOOTHING
        )
        log_in_classes = np.where(
            is_symbol, 0, log_counts - self.class_log_mass[classes]
        )
        return {
            "symbols": pack(
                np.where(is_symbol, token_ids, self.n_own + classes).astype(np.uint16)[
                    codes
                ],
                lengths,
            ),
            "n_tokens": lengths,
            "log_counts": run_sums(log_counts[codes], lengths),
            "log_in_classes": run_sums(log_in_classes[codes], lengths),
            "rare": to_lists(
                distinct.take(codes[is_rare]).cast(pa.string()),
                run_sums(is_rare, lengths),
            ),
        }


class HmmParameters(NamedTuple):
    """Initial, transition and emission probabilities. ``emissions`` has one row per state and one column per symbol.

    The corresponding event counts are stacked in a single matrix with one column per state: the initial counts first,
    then one row of transition counts per source state, then one row of emission counts per symbol.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HmmParameters:
        (initial,), transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        emissions = emissions + _SHARED_EMISSIONS * (
            emissions.sum(axis=1, keepdims=True) + 1
        )
        smoothed = initial + 1, transitions + 1, emissions.T.copy()
        return cls(*(table / table.sum(axis=-1, keepdims=True) for table in smoothed))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        layout = SegmentedLayout(lengths)
        observed = layout.arrange(symbols).astype(np.int64)
        emission_probs = self.emissions.take(observed, axis=1)
        boundary_transitions = layout.stitch(
            self.initial, self.transitions, emission_probs
        )
        expected = forward_backward(
            layout, self.initial, self.transitions, emission_probs
        )
        initial_counts = expected.states[:, layout.places[run_starts(lengths)]].sum(
            axis=1
        )
        emissions = np.column_stack(
            [
                np.bincount(observed, row, self.emissions.shape[1])
                for row in expected.states
            ]
        )
        return np.vstack(
            [initial_counts, expected.transitions + boundary_transitions, emissions]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        layout = SegmentedLayout(lengths)
        emission_probs = self.emissions.take(layout.arrange(symbols), axis=1)
        layout.stitch(self.initial, self.transitions, emission_probs)
        _, scales = scaled_forward(
            layout, self.initial, self.transitions, emission_probs
        )
        return run_sums(np.log10(scales[layout.places]), lengths)


def _initial_counts(
    symbols: np.ndarray, lengths: np.ndarray, n_states: int, n_symbols: int
) -> np.ndarray:
    """Seed the counts by assigning each text one state from its lowest symbol ID, which tends to separate languages."""
    states = np.minimum.reduceat(symbols, run_starts(lengths)) % n_states
    flat_indices = symbols.astype(np.int64) * n_states + np.repeat(states, lengths)
    emissions = np.bincount(flat_indices, minlength=n_symbols * n_states)
    transitions = np.bincount(states, lengths, n_states)[:, None] * (
        np.eye(n_states) + 0.01
    )
    return np.vstack(
        [
            np.bincount(states, minlength=n_states),
            transitions,
            emissions.reshape(n_symbols, n_states),
        ]
    )


def _sequences(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack(packed[chunk], np.uint16)
        for chunk in text_chunk_slices(packed, 2 * _TOKENS_PER_CHUNK)
    )


def _sum_event_counts(
    encoded: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_states: int,
    n_symbols: int,
) -> np.ndarray:
    """Sum the event counts within each partition, then merge the partial matrices with a shuffle on the row index."""
    shape = 1 + n_states + n_symbols, n_states

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(*chunk)
                for batch in batches
                for chunk in _sequences(batch["symbols"])
            ),
            np.zeros(shape),
        )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch({"row": rows, "counts": from_matrix(counts[rows])})

    partial_counts = encoded.mapInArrow(
        count_partition, "row bigint, counts array<double>"
    )
    sums = F.array([F.sum(F.col("counts")[state]) for state in range(n_states)]).alias(
        "counts"
    )
    aggregated = partial_counts.groupBy("row").agg(sums).toArrow()
    totals = np.zeros(shape)
    totals[aggregated["row"].to_numpy()] = flatten_values(aggregated["counts"]).reshape(
        -1, n_states
    )
    return totals


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Materialized ``counts`` of all training tokens, the common ``vocabulary``, and the HMM parameters (``chain``)."""

    counts: DataFrame
    vocabulary: Vocabulary
    chain: HmmParameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_states: int = N_STATES,
        n_iterations: int = N_ITERATIONS,
        symbol_frequency: float = SYMBOL_FREQUENCY,
        broadcast_frequency: float = BROADCAST_FREQUENCY,
    ) -> HiddenMarkovModel:
        """Train on ``docs``, one sequence each. ``broadcast_frequency`` affects only the query plan, not the scores."""
        if (
            n_states < 1
            or symbol_frequency * (2**16 - _N_CLASSES) < 1
            or broadcast_frequency <= 0
        ):
            raise ValueError(
                "A model needs a state, positive frequencies, and symbols that fit in 16 bits"
            )
        counts = materialize(token_counts(docs))
        vocabulary = Vocabulary.of(counts, symbol_frequency, broadcast_frequency)
        sizes = n_states, vocabulary.n_symbols
        # Sort sequences by length so that a batch is rarely held up by a single long text.
        encoded = docs.select(vocabulary.encoding()["symbols"].alias("symbols"))
        encoded = materialize(encoded.sortWithinPartitions(F.length("symbols")))
        params = HmmParameters.from_counts(
            _sum_event_counts(
                encoded, lambda *chunk: _initial_counts(*chunk, *sizes), *sizes
            )
        )
        for _ in range(n_iterations):
            params = HmmParameters.from_counts(
                _sum_event_counts(encoded, params.expected_counts, *sizes)
            )
        return cls(counts, vocabulary, params)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score``, ``unigram_score`` and ``perplexity`` per document.

        ``score`` is the exact log10 likelihood over all state paths, treating an unknown token as a single outcome
        of its class. ``unigram_score`` uses only the smoothed counts. A null or empty text consists of just the end
        token. A model trained on an empty corpus treats every token as unknown and all classes as equally likely.
        """
        columns = [
            column.alias(name) for name, column in self.vocabulary.encoding().items()
        ]
        # Materialize the row IDs before using them, so that task retries cannot change them.
        encoded = materialize(
            docs.select("doc_id", *columns).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare = salted_join(
            encoded.select("row", F.explode("rare").alias("token")),
            self.counts,
            ["token"],
        )
        rare_sums = rare.groupBy("row").agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("n") + SMOOTHING)).alias("log_rare_counts"),
        )
        by_length = (
            encoded.withColumn("n_rare", F.size("rare"))
            .drop("rare")
            .sortWithinPartitions("n_tokens")
        )
        per_doc = by_length.withColumn(
            "log_symbols", _likelihood(self.chain, F.col("symbols"))
        ).drop("symbols")

        n_unknown = F.col("n_rare") - F.zeroifnull("n_rare_known")
        log_rare = F.zeroifnull("log_rare_counts") + n_unknown * math.log10(SMOOTHING)
        log_mass = float(
            _log_normalizer(self.vocabulary.n_tokens, self.vocabulary.n_distinct)
        )
        score = F.col("log_symbols") + F.col("log_in_classes") + log_rare
        return per_doc.join(disable_broadcast(rare_sums), "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            score.alias("score"),
            (F.col("log_counts") + log_rare - F.col("n_tokens") * log_mass).alias(
                "unigram_score"
            ),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )


def _likelihood(params: HmmParameters, symbols: Column) -> Column:
    @F.arrow_udf("double")
    def log10_likelihood(packed: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [params.log10_likelihoods(*chunk) for chunk in _sequences(packed)]
            )
        )

    return log10_likelihood(symbols)
