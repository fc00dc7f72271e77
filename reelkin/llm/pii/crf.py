"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) that tags the words of each line.

Tags use BIO encoding: 0 is outside any span, and 2k + 1 and 2k + 2 begin and continue a span of the k-th kind. A tag's
score is the sum of the shape feature weights of its word and both neighbors, plus a transition weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.documents import text_or_empty
from reelkin.llm.kernels.chains import (
    TimeMajorLayout,
    SegmentedLayout,
    forward_backward,
    viterbi,
)
from reelkin.llm.kernels.optimize import minimize
from reelkin.llm.pii.patterns import PII_KINDS, Span
from reelkin.llm.pii.shapes import TokenizedLines, find_core_span
from reelkin.settings import SEED

N_TAGS = 1 + 2 * len(PII_KINDS)
MAX_EXAMPLES = 5000

_N_CONTEXTS = 3


class Weights(NamedTuple):
    """CRF weights. ``by_feature[c, t, f]`` is the score for tag t when the word at context position c has feature f."""

    initial: np.ndarray
    transitions: np.ndarray
    by_feature: np.ndarray

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Weights:
        initial, transitions, by_feature = np.split(
            vector, [N_TAGS, N_TAGS * (1 + N_TAGS)]
        )
        return cls(
            initial,
            transitions.reshape(N_TAGS, N_TAGS),
            by_feature.reshape(_N_CONTEXTS, N_TAGS, -1),
        )


class _Observations:
    """Features of a batch of lines, with the words in time-major order. Each distinct word form is scored once."""

    def __init__(
        self,
        lines: TokenizedLines,
        feature_ids: dict[str, int],
        layout: TimeMajorLayout,
    ) -> None:
        self.order = layout
        self._contexts = [self.order.arrange(form_ids) for form_ids in lines.contexts()]
        self._n_forms = len(lines.features)
        self._n_features = len(feature_ids)
        form_feature_pairs = [
            (form_id, feature_ids[name])
            for form_id, names in enumerate(lines.features)
            for name in names
            if name in feature_ids
        ]
        self._forms, self._features = (
            np.array(form_feature_pairs, np.int64).reshape(-1, 2).T
        )

    def scores(self, weights: Weights) -> np.ndarray:
        """Return the emission scores, with one row per tag and one column per word."""
        scores = np.zeros((N_TAGS, len(self.order.places)), weights.by_feature.dtype)
        for form_ids, context_weights in zip(self._contexts, weights.by_feature):
            for tag_scores, tag_weights in zip(scores, context_weights):
                form_scores = np.bincount(
                    self._forms, tag_weights[self._features], self._n_forms
                )
                tag_scores += form_scores.astype(scores.dtype).take(form_ids)
        return scores

    def counts(self, marginals: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the feature counts in weight vector order, given the tag ``marginals`` of each word."""
        by_feature = [
            np.bincount(
                self._features,
                np.bincount(form_ids, tag_probs, self._n_forms)[self._forms],
                self._n_features,
            )
            for form_ids in self._contexts
            for tag_probs in marginals
        ]
        return np.concatenate(
            [
                marginals[:, self.order.first_tokens].sum(axis=1),
                transitions.ravel(),
                *by_feature,
            ]
        )


class ShapeTagger(NamedTuple):
    feature_numbers: dict[str, int]
    weights: Weights

    @classmethod
    def fit(
        cls, labeled: DataFrame, max_examples: int = MAX_EXAMPLES, reg: float = 0.2
    ) -> ShapeTagger:
        """Maximize the L2-regularized likelihood of up to ``max_examples`` rows (``text``, ``spans``), sampled by hash.

        A word is labeled with a span if it overlaps it. Null spans and spans of unknown kinds are ignored. A tagger
        trained without any spans predicts none.
        """
        df = labeled.select(text_or_empty().alias("text"), "spans")
        examples = df.orderBy(F.xxhash64(F.lit(SEED), "text", "spans")).take(
            max_examples
        ) or [("", None)]
        lines = TokenizedLines.of(pa.array([text for text, _ in examples]))
        feature_names = sorted(
            {name for form_features in lines.features for name in form_features}
        )
        feature_ids = {name: i for i, name in enumerate(feature_names)}
        observations = _Observations(lines, feature_ids, TimeMajorLayout(lines.lengths))

        true_tags = np.eye(N_TAGS)[
            :, observations.order.arrange(_encode_example_tags(lines, examples))
        ]
        transition_counts = (
            true_tags[:, prev] @ true_tags[:, curr].T
            for prev, curr in observations.order.steps()
        )
        true_counts = observations.counts(
            true_tags, sum(transition_counts, np.zeros((N_TAGS, N_TAGS)))
        )

        def compute_loss_and_gradient(vector: np.ndarray) -> tuple[float, np.ndarray]:
            weights = Weights.from_vector(vector)
            scores = observations.scores(weights)
            max_scores = scores.max(axis=0)
            potentials = (
                np.exp(weights.initial),
                np.exp(weights.transitions),
                np.exp(scores - max_scores),
            )
            expected = forward_backward(observations.order, *potentials)
            loss = (
                expected.log_weight
                + max_scores.sum()
                - vector @ true_counts
                + reg / 2 * vector @ vector
            )
            return (
                loss,
                observations.counts(expected.states, expected.transitions)
                - true_counts
                + reg * vector,
            )

        solution = minimize(compute_loss_and_gradient, len(true_counts), tolerance=1e-4)
        return cls(feature_ids, Weights.from_vector(solution.astype(np.float32)))

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span, str]]:
        """Yield (text index, span, content) for each predicted span, with surrounding punctuation stripped."""
        lines = TokenizedLines.of(texts)
        layout, (initial, transitions, _) = SegmentedLayout(lines.lengths), self.weights
        scores = _Observations(lines, self.feature_numbers, layout).scores(self.weights)
        layout.pin(initial, transitions, scores)
        path = viterbi(layout, initial, transitions, scores)
        text_id = byte_offset = n_code_points = -1
        for kind, first, last in _decode_spans(
            path[layout.places], np.cumsum(lines.lengths)
        ):
            start = lines.words.starts[first]
            end = lines.words.ends[last]
            if start >= lines.offsets[text_id + 1]:
                text_id = int(np.searchsorted(lines.offsets, start, "right")) - 1
                byte_offset = lines.offsets[text_id]
                n_code_points = 0
            byte_offset, n_code_points = start, n_code_points + len(
                lines.data[byte_offset:start].decode()
            )
            content = lines.data[start:end].decode()
            core_start, core_end = find_core_span(content)
            yield text_id, Span(
                kind, n_code_points + core_start, n_code_points + core_end
            ), content[core_start:core_end]


def _encode_example_tags(lines: TokenizedLines, examples: list[tuple]) -> np.ndarray:
    tags = np.zeros(len(lines.forms), np.int64)
    for offset, (text, spans) in zip(lines.offsets, examples):
        for kind, *bounds in filter(None, spans or ()):
            if kind in PII_KINDS and None not in bounds:
                start, end = (offset + len(text[:bound].encode()) for bound in bounds)
                first = lines.words.ends.searchsorted(start, "right")
                stop = lines.words.starts.searchsorted(end)
                tags[first:stop] = 2 * PII_KINDS.index(kind) + 2
                tags[first:stop][:1] -= 1
    return tags


def _decode_spans(
    tags: np.ndarray, line_ends: np.ndarray
) -> Iterator[tuple[str, int, int]]:
    """Yield the kind and the first and last word index of each span. An orphan continuation tag starts a new span."""
    tagged = np.flatnonzero(tags)
    kinds, is_continuation = np.divmod(tags[tagged] - 1, 2)
    can_extend = (
        (np.diff(tagged, prepend=-2) == 1)
        & (np.diff(kinds, prepend=-1) == 0)
        & ~np.isin(tagged, line_ends)
    )
    span_starts = np.flatnonzero(~(can_extend & (is_continuation == 1)))
    for first, stop in zip(span_starts, [*span_starts[1:], len(tagged)]):
        yield PII_KINDS[kinds[first]], tagged[first], tagged[stop - 1]
