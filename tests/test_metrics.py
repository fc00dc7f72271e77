from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.mllib.evaluation import RankingMetrics

from reelkin.operators.metrics import (
    compute_ranking_metrics,
    mean_metrics,
    personalized_list_hits,
    prediction_error,
)
from reelkin.sources.tables import create_local_df


def compute_case_hits(spark, cases):
    """Compute recommendation hits from ``cases``, one (ranked movies, relevant movies) pair per user."""
    recs = [
        (user, rank, movie)
        for user, (ranked, _) in enumerate(cases)
        for rank, movie in enumerate(ranked, 1)
    ]
    ground_truth = [
        (user, movie) for user, (_, relevant) in enumerate(cases) for movie in relevant
    ]
    return personalized_list_hits(
        create_local_df(spark, recs, "user_id bigint, rank int, movie_id bigint"),
        create_local_df(spark, ground_truth, "user_id bigint, movie_id bigint"),
    )


def test_ranking_metrics_match_hand_computed_values(spark):
    cases = [
        ([1, 2, 3], [1, 3, 3]),
        ([1, 2, 3], [2, 4, 5, 6]),
        ([1, 2, 3], [9]),
        ([1], [1, 2]),
        ([1], []),
        ([], [1]),
    ]
    metrics = (
        compute_ranking_metrics(compute_case_hits(spark, cases), 3)
        .orderBy("user_id")
        .select("precision_at_k", "ap_at_k", "ndcg_at_k")
    )
    expected = [
        (2 / 3, 5 / 6, 0.919721),
        (1 / 3, 1 / 6, 0.296082),
        (0, 0, 0),
        (1 / 3, 1 / 2, 0.613147),
    ]
    assert metrics.collect() == [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.mark.filterwarnings("ignore::FutureWarning")
@pytest.mark.parametrize("k", [1, 10, 40])
def test_mean_ranking_metrics_match_mllib(spark, k):
    rng = random.Random(k)
    cases = [
        tuple(rng.sample(range(60), rng.randint(1, 25)) for _ in range(2))
        for _ in range(50)
    ]
    mllib_metrics = RankingMetrics(spark.sparkContext.parallelize(cases, 2))
    expected = (
        50,
        mllib_metrics.precisionAt(k),
        mllib_metrics.meanAveragePrecisionAt(k),
        mllib_metrics.ndcgAt(k),
    )
    assert mean_metrics(
        compute_ranking_metrics(compute_case_hits(spark, cases), k)
    ).first() == pytest.approx(expected)


def test_rmse_matches_mllib(spark):
    predictions = spark.range(100).selectExpr(
        "double(id % 5) AS rating", "sqrt(id) AS prediction"
    )
    expected = RegressionEvaluator(labelCol="rating").evaluate(predictions)
    assert prediction_error(predictions).first() == pytest.approx((100, expected))
