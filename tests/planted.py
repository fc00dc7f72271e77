"""Synthetic ratings with a known structure and reference implementations for testing the factor model."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

LARGE_ID_OFFSET = 2**40


def make_synthetic_ratings(n_users=40, n_movies=30):
    """Generate ratings where users prefer movies of matching index parity. Includes repeat ratings and 64-bit IDs."""
    rng = random.Random(3)
    rows = []
    for user in range(n_users):
        for movie in rng.choices(range(n_movies), k=rng.choice([2, 30, 40])):
            rating = (4.5 if (user + movie) % 2 == 0 else 1.0) + rng.choice(
                [-0.5, 0, 0.5]
            )
            rows.append(
                (LARGE_ID_OFFSET + user, movie - 5, rating, int(1000 * rng.random()))
            )
    return rows


def collect_factors(factors_df):
    return {row.id: np.array(row.factors) for row in factors_df.collect()}


def solve_ridge_factors(rating_triples, fixed_factors, reg):
    """Solve a ridge regression for each id in (id, other id, rating) rows, holding the other factors fixed."""
    rows_by_id = defaultdict(list)
    for entity_id, other_id, rating in rating_triples:
        if other_id in fixed_factors:
            rows_by_id[entity_id].append([*fixed_factors[other_id], rating])
    factors = {}
    for entity_id, rows in rows_by_id.items():
        design = np.array(rows)[:, :-1]
        ratings = np.array(rows)[:, -1]
        factors[entity_id] = np.linalg.solve(
            design.T @ design + reg * len(rows) * np.eye(design.shape[1]),
            design.T @ ratings,
        )
    return factors


def assert_vectors_close(actual, expected, tolerance=2e-3):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


def assert_top_n_recommendations(
    recommendations, user_factors, movie_factors, n, seen=frozenset()
):
    """Assert that (user, rank, movie, score) rows rank each user's top n movies by score, excluding seen pairs."""
    recs_by_user = defaultdict(list)
    for user, rank, movie, score in sorted(recommendations):
        recs_by_user[user].append((rank, movie, score))
    assert recs_by_user.keys() <= user_factors.keys()
    for user, vector in user_factors.items():
        scores = {
            movie: vector @ factors
            for movie, factors in movie_factors.items()
            if (user, movie) not in seen
        }
        top_scores = sorted(scores.values(), reverse=True)[:n]
        assert [rank for rank, _, _ in recs_by_user[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({movie for _, movie, _ in recs_by_user[user]}) == len(top_scores)
        np.testing.assert_allclose(
            [score for _, _, score in recs_by_user[user]], top_scores, atol=1e-4
        )
        np.testing.assert_allclose(
            [scores[movie] for _, movie, _ in recs_by_user[user]], top_scores, atol=1e-4
        )


def reference_ranking_metrics(recs_by_user, relevant_pairs, k):
    """Compute precision, average precision and NDCG at k from their definitions, averaged over users."""
    scores = []
    for user, movies in recs_by_user.items():
        max_hits = min(k, sum(pair_user == user for pair_user, _ in relevant_pairs))
        hit_ranks = np.array(
            [
                rank
                for rank, movie in enumerate(movies[:k], 1)
                if (user, movie) in relevant_pairs
            ]
        )
        dcg, ideal_dcg = (
            sum(1 / np.log2(ranks + 1))
            for ranks in (hit_ranks, np.arange(1, max_hits + 1))
        )
        scores.append(
            (
                len(hit_ranks) / k,
                sum(np.arange(1, len(hit_ranks) + 1) / hit_ranks) / max_hits,
                dcg / ideal_dcg,
            )
        )
    return np.mean(scores, axis=0).tolist()
