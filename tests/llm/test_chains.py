"""Test forward-backward and Viterbi against brute-force enumeration, and the optimizer against a closed form."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from reelkin.llm.kernels.chains import (
    TimeMajorLayout,
    SegmentedLayout,
    forward_backward,
    scaled_forward,
    viterbi,
)
from reelkin.llm.kernels.optimize import minimize
from reelkin.llm.kernels.words import run_sums

N_STATES = 3


@pytest.mark.parametrize("lengths", [[1], [3, 1, 5, 3, 2], [4, 4]])
def test_forward_backward_and_viterbi_match_brute_force(lengths):
    rng = np.random.default_rng(len(lengths))
    layout = TimeMajorLayout(np.array(lengths))
    initial = rng.random(N_STATES)
    transitions = rng.random((N_STATES, N_STATES))
    emissions = rng.random((sum(lengths), N_STATES))

    posteriors = []
    transition_counts = np.zeros((N_STATES, N_STATES))
    log_weight = 0
    best_paths = []
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(N_STATES), repeat=len(seq_emissions))))
        weights = initial[paths[:, 0]] * transitions[paths[:, :-1], paths[:, 1:]].prod(
            axis=1
        )
        weights *= seq_emissions[np.arange(len(seq_emissions)), paths].prod(axis=1)
        posteriors += [
            np.bincount(column, weights / weights.sum()) for column in paths.T
        ]
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_weight += np.log(weights.sum())
        best_paths += list(paths[weights.argmax()])

    arranged_emissions = layout.arrange(emissions).T
    result = forward_backward(layout, initial, transitions, arranged_emissions)
    np.testing.assert_allclose(result.states.T[layout.places], posteriors)
    np.testing.assert_allclose(result.transitions, transition_counts)
    assert result.log_weight == pytest.approx(log_weight)
    assert (
        list(
            viterbi(
                layout, np.log(initial), np.log(transitions), np.log(arranged_emissions)
            )[layout.places]
        )
        == best_paths
    )


@pytest.mark.parametrize("longest", [1, 2, 7, 500])
@pytest.mark.parametrize("lengths", [[1], [7, 1, 15, 14, 2, 8], [3, 2001, 40]])
@pytest.mark.parametrize("switching", [1, 1e-9])
def test_segmented_forward_backward_matches_unsegmented(lengths, longest, switching):
    rng, lengths = np.random.default_rng(longest), np.array(lengths)
    initial = rng.random(N_STATES)
    transitions = np.eye(N_STATES) + switching * rng.random((N_STATES, N_STATES))
    emissions = rng.random((lengths.sum(), N_STATES)) * 1e-6
    unsegmented = TimeMajorLayout(lengths)
    segmented = SegmentedLayout(lengths, longest)
    unsegmented_emissions = unsegmented.arrange(emissions).T
    segmented_emissions = segmented.arrange(emissions).T
    boundary_counts = segmented.stitch(initial, transitions, segmented_emissions)
    assert len(list(segmented.steps())) < longest

    def run_inference(layout, arranged_emissions):
        result = forward_backward(layout, initial, transitions, arranged_emissions)
        _, scales = scaled_forward(layout, initial, transitions, arranged_emissions)
        return (
            result.states.T[layout.places],
            run_sums(np.log(scales[layout.places]), lengths),
            result.transitions,
        )

    posteriors, log_weights, transition_counts = run_inference(
        segmented, segmented_emissions
    )
    for actual, expected in zip(
        (posteriors, log_weights, transition_counts + boundary_counts),
        run_inference(unsegmented, unsegmented_emissions),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("longest", [1, 2, 7, 500])
@pytest.mark.parametrize("lengths", [[1], [7, 1, 15, 14, 2, 8], [3, 2001, 40]])
@pytest.mark.parametrize("stickiness", [0, 30])
def test_segmented_viterbi_matches_unsegmented(lengths, longest, stickiness):
    rng = np.random.default_rng(longest)
    lengths = np.array(lengths)
    initial = rng.normal(size=N_STATES)
    scores = rng.normal(size=(lengths.sum(), N_STATES))
    transitions = stickiness * np.eye(N_STATES) + rng.normal(size=(N_STATES, N_STATES))
    unsegmented = TimeMajorLayout(lengths)
    segmented = SegmentedLayout(lengths, longest)
    segmented_scores = segmented.arrange(scores).T
    segmented.pin(initial, transitions, segmented_scores)
    expected = viterbi(
        unsegmented, initial, transitions, unsegmented.arrange(scores).T
    )[unsegmented.places]
    np.testing.assert_array_equal(
        viterbi(segmented, initial, transitions, segmented_scores)[segmented.places],
        expected,
    )


def test_optimizer_solves_least_squares():
    rng = np.random.default_rng(0)
    design_matrix = rng.normal(size=(50, 8)) * np.arange(1, 9)
    targets = rng.normal(size=50)

    def loss_and_gradient(weights):
        residuals = design_matrix @ weights - targets
        return residuals @ residuals, 2 * residuals @ design_matrix

    np.testing.assert_allclose(
        minimize(loss_and_gradient, 8, tolerance=1e-14),
        np.linalg.lstsq(design_matrix, targets)[0],
        atol=1e-6,
    )
