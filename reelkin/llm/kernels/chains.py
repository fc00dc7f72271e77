"""Forward-backward and Viterbi algorithms for linear-chain models, vectorized across sequences.

Matrices have one row per state and one column per token. ``transitions[a, b]`` is the transition weight from a to b.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from reelkin.functions.arrays import positions_in_runs, run_starts

SEGMENT_TOKENS = 2048


class TimeMajorLayout:
    """Packed layout for variable-length sequences: tokens are ordered by time step, then longest sequence first.

    This lets a recurrence advance all active sequences with a single operation on contiguous columns.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._widths = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        self._starts = run_starts(self._widths)
        self.places = self._starts[positions_in_runs(lengths)] + np.repeat(
            length_ranks, lengths
        )
        self.first_tokens = slice(0, int(self._widths[0]))

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the column slices of the previous and current tokens for each time step after the first."""
        columns = self._starts[:-1], self._starts[1:], self._widths[1:]
        for prev_start, start, width in zip(
            *(column[:: -1 if backward else 1].data for column in columns)
        ):
            yield slice(prev_start, prev_start + width), slice(start, start + width)

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-token values from sequence-major to time-major order. Index by ``places`` to invert."""
        arranged = np.empty_like(values)
        arranged[self.places] = values
        return arranged


class SegmentedLayout(TimeMajorLayout):
    """Time-major layout that splits long sequences into segments, limiting a recurrence to ``max_length`` steps.

    After ``stitch``, sums over segment paths equal sums over full-sequence paths. After ``pin``, the Viterbi paths of
    the segments concatenate to the Viterbi paths of the full sequences.
    """

    def __init__(self, lengths: np.ndarray, max_length: int = SEGMENT_TOKENS) -> None:
        n_segments = -(-lengths // max_length)
        segment_indices = positions_in_runs(n_segments)
        is_split = np.repeat(n_segments > 1, n_segments)
        sizes = np.minimum(
            np.repeat(lengths, n_segments) - segment_indices * max_length, max_length
        )
        super().__init__(sizes)
        self._cut_sizes, self._cut_places = (
            sizes[is_split],
            self.places[np.repeat(is_split, sizes)],
        )
        self._sequels = np.flatnonzero(segment_indices[is_split])

    def stitch(
        self, initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        """Multiply the forward and backward messages at each segment boundary into ``emissions``, in place.

        Return the expected transition counts across the boundaries. All weights must be positive.
        """
        boundary_counts = np.zeros_like(transitions)
        continuations = self._sequels
        if not len(continuations):
            return boundary_counts
        transfer = self._transfer_matrices(transitions, emissions)
        forward_in = np.tile(initial, (len(transfer), 1))
        forward_out = np.empty_like(forward_in)
        backward = np.ones_like(forward_in)
        for segment in continuations:
            weights = forward_in[segment - 1] @ transfer[segment - 1]
            forward_out[segment - 1] = weights / weights.sum()
            forward_in[segment] = forward_out[segment - 1] @ transitions
        for segment in continuations[::-1]:
            boundary_weights = transitions * (transfer[segment] @ backward[segment])
            boundary_weights /= forward_out[segment - 1] @ boundary_weights.sum(axis=1)
            backward[segment - 1] = boundary_weights.sum(axis=1)
            boundary_counts += forward_out[segment - 1, :, None] * boundary_weights
        boundaries = run_starts(self._cut_sizes)[continuations]
        emissions[:, self._cut_places[boundaries]] *= (
            forward_in[continuations] / initial
        ).T
        emissions[:, self._cut_places[boundaries - 1]] *= backward[continuations - 1].T
        return boundary_counts

    def _transfer_matrices(
        self, transitions: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        """Return the total path weight by first and last state for each segment of a split sequence, up to scale."""
        layout = TimeMajorLayout(self._cut_sizes)
        transitions_t = transitions.T.copy()
        emissions = emissions.take(layout.arrange(self._cut_places), axis=1)
        transfer = (
            np.eye(len(transitions))[:, :, None] * emissions[:, layout.first_tokens]
        )
        for _, curr in layout.steps():
            active = transfer[:, :, : curr.stop - curr.start]
            np.multiply(
                transitions_t @ active,
                emissions[:, curr] / active.sum(axis=(0, 1)),
                out=active,
            )
        return transfer.transpose(2, 0, 1)[layout.places[run_starts(self._cut_sizes)]]

    def pin(
        self, initial: np.ndarray, transitions: np.ndarray, scores: np.ndarray
    ) -> None:
        """Mask ``scores`` in place to fix both tokens at each segment boundary to their full-sequence Viterbi states.

        Weights are in log space. Sums across segments use float64, so rounding error does not grow with length.
        """
        continuations = self._sequels
        n_states = len(transitions)
        if not len(continuations):
            return
        transfer = self._best_passages(transitions, scores).astype(np.float64)
        best = transfer + initial[:, None]
        for segment in continuations:
            entry_scores = (best[segment - 1].max(axis=0)[:, None] + transitions).max(
                axis=0
            )
            best[segment] = transfer[segment] + entry_scores[:, None]
        first_states, last_states = np.divmod(
            best.reshape(len(best), -1).argmax(axis=1), n_states
        )
        for segment in continuations[::-1] - 1:
            exit_scores = best[segment] + transitions[:, first_states[segment + 1]]
            first_states[segment], last_states[segment] = divmod(
                exit_scores.argmax(), n_states
            )
        boundaries = run_starts(self._cut_sizes)[continuations]
        scores[:, self._cut_places[boundaries]] += _identity_transitions(scores)[
            :, first_states[continuations]
        ]
        scores[:, self._cut_places[boundaries - 1]] += _identity_transitions(scores)[
            :, last_states[continuations - 1]
        ]

    def _best_passages(self, transitions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the best path score by first and last state for each segment of a split sequence."""
        layout = TimeMajorLayout(self._cut_sizes)
        transition_scores = transitions[:, :, None]
        scores = scores.take(layout.arrange(self._cut_places), axis=1)
        transfer = (
            _identity_transitions(scores)[:, :, None] + scores[:, layout.first_tokens]
        )
        for _, curr in layout.steps():
            active = transfer[:, :, : curr.stop - curr.start]
            np.add(
                (active[:, :, None] + transition_scores).max(axis=1),
                scores[:, curr],
                out=active,
            )
        return transfer.transpose(2, 0, 1)[layout.places[run_starts(self._cut_sizes)]]


def _identity_transitions(scores: np.ndarray) -> np.ndarray:
    """Return a log-space identity matrix over the states of ``scores``, which allows only self-transitions."""
    return np.where(np.eye(len(scores), dtype=bool), 0, -np.inf).astype(scores.dtype)


class Expectations(NamedTuple):
    """Posterior state probabilities per token, expected transition counts, and the log of the total path weight."""

    states: np.ndarray
    transitions: np.ndarray
    log_weight: float


def scaled_forward(
    layout: TimeMajorLayout,
    initial: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's forward probabilities, normalized to avoid underflow, and the scaling factors.

    The product of a sequence's scaling factors is its total path weight (its likelihood, for a hidden Markov model).
    """
    forward = emissions.copy()
    scales = np.empty(emissions.shape[1])
    transitions_t = transitions.T.copy()
    for prev, curr in chain([(None, layout.first_tokens)], layout.steps()):
        probs = forward[:, curr]
        probs *= initial[:, None] if prev is None else transitions_t @ forward[:, prev]
        probs /= np.add.reduce(probs, out=scales[curr])
    return forward, scales


def forward_backward(
    layout: TimeMajorLayout,
    initial: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> Expectations:
    states, scales = scaled_forward(layout, initial, transitions, emissions)
    messages = emissions / scales
    pair_weights = np.zeros_like(transitions)
    for prev, curr in layout.steps(backward=True):
        prev_states = states[:, prev]
        curr_messages = messages[:, curr]
        pair_weights += prev_states @ curr_messages.T
        backward = transitions @ curr_messages
        prev_states *= backward
        messages[:, prev] *= backward
    return Expectations(states, pair_weights * transitions, float(np.log(scales).sum()))


def viterbi(
    layout: TimeMajorLayout,
    initial: np.ndarray,
    transitions: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return each token's state on its sequence's best path. Weights are in log space; ``scores`` is overwritten."""
    scores[:, layout.first_tokens] += initial[:, None]
    transition_scores = transitions[:, :, None]
    for prev, curr in layout.steps():
        scores[:, curr] += np.maximum.reduce(scores[:, None, prev] + transition_scores)
    path = np.empty(scores.shape[1], np.int64)
    n_active = 0
    for prev, curr in chain(layout.steps(backward=True), [(None, layout.first_tokens)]):
        if curr.start + n_active < curr.stop:
            last_tokens = slice(curr.start + n_active, curr.stop)
            path[last_tokens], n_active = (
                scores[:, last_tokens].argmax(axis=0),
                curr.stop - curr.start,
            )
        if prev is not None:
            path[prev] = (
                scores[:, prev] + transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
    return path
