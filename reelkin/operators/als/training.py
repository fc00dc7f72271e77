"""ALS model training, and fold-in of individual users or movies into a fitted model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.concurrency import parallel_map
from reelkin.functions.values import all_not_null
from reelkin.operators.als.blocks import (
    OTHER_KIND,
    HalfStep,
    BlockLayout,
    gram_matrix,
    merge_readers,
    vector_bytes,
    vectors_fit_broadcast,
)
from reelkin.operators.als.model import AlsSettings, FactorModel
from reelkin.operators.als.parcels import apply_per_block
from reelkin.operators.skew import HotKeys, skew_join, aggregate_by_key
from reelkin.operators.splits import filter_valid_ratings
from reelkin.settings import Limits, row_based_arrow_batching
from reelkin.sources.scratch import materialize_with_cleanup, materialize

_VECTOR_COLUMNS = ["id", "n_ratings", "factors"]
_RATING_DTYPE = np.dtype(
    [("user_id", np.int64), ("movie_id", np.int64), ("rating", np.float64)]
)
_PAIR_KEY = ["user_id", "movie_id"]
_MERGED_SCHEMA = "user_id bigint, movie_id bigint, n_ratings bigint, target double"


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate duplicate ratings into their mean, weighted by their count. The optimal factors are unchanged."""
    valid_ratings = materialize(
        filter_valid_ratings(ratings).select("user_id", "movie_id", "rating"),
        compact=True,
    )
    hot_keys = HotKeys.of(valid_ratings, ["user_id"])
    n_blocks = Limits.of(valid_ratings.sparkSession).tasks_for(hot_keys.other_rows)
    with_blocks = hot_keys.ordinary(valid_ratings).withColumn(
        "block", F.pmod(F.hash("user_id"), F.lit(n_blocks))
    )
    merged = apply_per_block(
        with_blocks,
        n_blocks,
        _RATING_DTYPE,
        _PAIR_KEY,
        _merge_duplicates,
        _MERGED_SCHEMA,
    )
    if hot_keys.n_keys:
        agg_exprs = F.count("*").alias("n_ratings"), F.avg("rating").alias("target")
        merged = merged.unionByName(
            hot_keys.crowded(valid_ratings).groupBy(_PAIR_KEY).agg(*agg_exprs)
        )
    return merged.withColumns(
        {
            "target": F.col("target").cast("float"),
            "weight": F.col("n_ratings").cast("float"),
        }
    )


def _merge_duplicates(ratings: pa.Table) -> pa.Table:
    merged = ratings.group_by(_PAIR_KEY, use_threads=False).aggregate(
        [("rating", "count"), ("rating", "mean")]
    )
    return merged.select([*_PAIR_KEY, "rating_count", "rating_mean"]).rename_columns(
        [*_PAIR_KEY, "n_ratings", "target"]
    )


def preference_cells(ratings: DataFrame, alpha: float) -> DataFrame:
    """Build one implicit-feedback cell per distinct rated user-movie pair.

    Rated pairs have preference 1 and confidence 1 + alpha; all others have preference 0 and confidence 1. The
    background Gram term treats every pair as unrated, so each cell stores only the correction (Hu, Koren and
    Volinsky 2008).
    """
    interactions = materialize(
        ratings.filter(all_not_null("user_id", "movie_id")).select(
            "user_id", "movie_id"
        )
    )
    pairs = aggregate_by_key(interactions, ["user_id"], lambda df: df.distinct())
    weight = F.lit(alpha).cast("float")
    target = F.lit((1 + alpha) / alpha).cast("float")
    return pairs.withColumns(
        {"n_ratings": F.lit(1), "target": target, "weight": weight}
    )


class Trainer:
    """ALS trainer that partitions the training data once and reuses it to fit ``n_trials`` models at a time.

    Setting ``implicit_alpha`` enables implicit feedback: models learn which movies a user rates, not the rating values.
    """

    def __init__(
        self, train: DataFrame, implicit_alpha: float | None = None, n_trials: int = 1
    ) -> None:
        spark = self._spark = train.sparkSession
        self._implicit = implicit_alpha is not None
        self._n_trials = n_trials
        with row_based_arrow_batching(spark):
            self.cells = materialize_with_cleanup(
                spark,
                lambda: (
                    preference_cells(train, implicit_alpha)
                    if self._implicit
                    else rating_cells(train)
                ),
                compact=True,
            )
        layouts = parallel_map(
            spark,
            lambda kind: BlockLayout.plan(self.cells, kind, by_broadcast=True),
            OTHER_KIND,
        )
        self._layouts = dict(zip(OTHER_KIND, layouts))
        self._problems = {}

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        return self.fit_all([settings])[0]

    def fit_all(self, grid: Sequence[AlsSettings]) -> list[FactorModel]:
        """Fit one model per entry in ``grid``. Settings that differ only in ``max_iter`` share a trial."""
        max_iter = max(params.max_iter for params in grid)
        trials = sorted(
            {replace(params, max_iter=max_iter) for params in grid},
            key=astuple,
            reverse=True,
        )
        self._lay_out(trials[0].rank)
        batch_size, models = self._trials_at_once(trials), {}
        for start in range(0, len(trials), batch_size):
            batch = trials[start : start + batch_size]
            models |= self._fit_together(
                batch, [p for p in grid if replace(p, max_iter=max_iter) in batch]
            )
        return [models[params] for params in grid]

    def _lay_out(self, rank: int) -> None:
        """Materialize both sides' problems, using the shuffle plan if factors of this rank are too big to broadcast."""
        layouts = self._layouts
        for kind, other_kind in OTHER_KIND.items():
            if layouts[kind].by_broadcast and not vectors_fit_broadcast(
                self._spark, layouts[other_kind].n_ids, rank
            ):
                layouts[kind], self._problems = (
                    BlockLayout.plan(self.cells, kind, self._n_trials),
                    {},
                )

        def materialize_problems(kind: str) -> DataFrame:
            other_layout = layouts[OTHER_KIND[kind]]
            cells = (
                _without_readers(self.cells, kind)
                if other_layout.by_broadcast
                else other_layout.place(self.cells)
            )
            with row_based_arrow_batching(self._spark):
                return materialize_with_cleanup(
                    self._spark,
                    lambda: layouts[kind].problems(layouts[kind].place(cells)),
                    compact=True,
                )

        self._problems = self._problems or {
            kind: materialize_problems(kind) for kind in OTHER_KIND
        }

    def _trials_at_once(self, trials: Sequence[AlsSettings]) -> int:
        """Return how many trials can share Spark stages within the broadcast size limit (at least one)."""
        counts = [
            self._layouts[other].n_ids
            for kind, other in OTHER_KIND.items()
            if self._layouts[kind].by_broadcast
        ]
        bytes_per_trial = vector_bytes(
            max(counts, default=0), max(trial.rank for trial in trials)
        )
        return (
            max(1, Limits.of(self._spark).broadcast_bytes // bytes_per_trial)
            if bytes_per_trial
            else len(trials)
        )

    def _fit_together(
        self, trials: Sequence[AlsSettings], grid: Sequence[AlsSettings]
    ) -> dict[AlsSettings, FactorModel]:
        """Fit a batch of trials in shared stages.

        Each iteration's factors are broadcast or materialized, so losing an executor does not recompute earlier ones.
        """
        max_iter = trials[0].max_iter
        reg_params = [trial.reg for trial in trials]
        steps = {
            kind: HalfStep(self._layouts[kind], self._problems[kind], reg_params)
            for kind in OTHER_KIND
        }
        user_factors, models = self._first_users(trials), {}
        with closing(steps["movie"]), closing(steps["user"]):
            for iteration in range(1, max_iter + 1):
                finished = [params for params in grid if params.max_iter == iteration]
                movie_factors = self._take(
                    "movie",
                    steps["movie"],
                    user_factors,
                    trials,
                    is_result=bool(finished),
                )
                user_factors = self._take(
                    "user",
                    steps["user"],
                    movie_factors,
                    trials,
                    is_result=bool(finished),
                )
                for params in finished:
                    in_trial = F.col("trial") == trials.index(
                        replace(params, max_iter=max_iter)
                    )
                    trial_factors = (
                        df.filter(in_trial)[_VECTOR_COLUMNS]
                        for df in (user_factors, movie_factors)
                    )
                    models[params] = FactorModel(*trial_factors, params)
        return models

    def _first_users(self, trials: Sequence[AlsSettings]) -> DataFrame:
        users = self._problems["user"]
        if self._layouts["user"].n_cut_ids:
            users = merge_readers(users, "id")
        initial_factors = F.array(*map(_random_vector, trials))
        return users.select(
            "id", "readers", F.posexplode(initial_factors).alias("trial", "factors")
        )

    def _take(
        self,
        kind: str,
        step: HalfStep,
        fixed_factors: DataFrame,
        trials: Sequence[AlsSettings],
        is_result: bool,
    ) -> DataFrame:
        """Run one ALS half-step. Intermediate shuffle and scratch data is released when it completes."""
        layout, grams = self._layouts[kind], None
        if self._implicit:
            grams = [
                gram_matrix(fixed_factors.filter(F.col("trial") == i), t.rank)
                for i, t in enumerate(trials)
            ]
        if layout.by_broadcast and not (
            is_result or self._implicit or layout.n_cut_ids
        ):
            return step.solve(fixed_factors, packed=True)
        return materialize_with_cleanup(
            self._spark, lambda: step.solve(fixed_factors, grams, packed=not is_result)
        )


def _without_readers(cells: DataFrame, kind: str) -> DataFrame:
    """Add a placeholder block id for the other side, for when the factors of ``kind`` are not shuffled to it."""
    return cells.withColumn(f"{OTHER_KIND[kind]}_block", F.lit(0))


def _random_vector(settings: AlsSettings) -> Column:
    """Return an initial factor vector of roughly unit norm, deterministic for a given seed and id."""
    scale = math.sqrt(3 / settings.rank) / 2**63
    indices = F.sequence(F.lit(1), F.lit(settings.rank))
    return F.transform(
        indices,
        lambda index: (F.xxhash64(F.lit(settings.seed), "id", index) * scale).cast(
            "float"
        ),
    )


def fit(train: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit one explicit-feedback model. Rows without a user, a movie or a finite rating are ignored."""
    return Trainer(train).fit(settings)


def fold_in(
    kind: str, ratings: DataFrame, fixed_factors: DataFrame, reg: float
) -> DataFrame:
    """Solve for the user or movie (``kind``) factors in ``ratings``, given the other side's ``fixed_factors``.

    Rows with no match in ``fixed_factors`` are ignored; ids with only such rows are omitted from the result.
    """
    spark = ratings.sparkSession
    key = f"{OTHER_KIND[kind]}_id"
    n_fixed, rank = fixed_factors.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("factors")))
    ).first()

    def solve_factors() -> DataFrame:
        matched = skew_join(
            ratings,
            fixed_factors.select(F.col("id").alias(key)),
            key,
            "left_semi",
            table_rows=n_fixed,
        )
        with row_based_arrow_batching(spark):
            cells = materialize(rating_cells(matched), compact=True)
        layout = BlockLayout.plan(
            cells, kind, by_broadcast=vectors_fit_broadcast(spark, n_fixed, rank)
        )
        with_blocks = layout.place(_without_readers(cells, kind))
        factors = fixed_factors.withColumn("trial", F.lit(0))
        if not layout.by_broadcast:
            readers = with_blocks.select(
                F.col(key).alias("id"), F.array(f"{kind}_block").alias("readers")
            )
            factors = factors.join(merge_readers(readers, "id"), "id")
        with closing(HalfStep(layout, layout.problems(with_blocks), [reg])) as step:
            return materialize(step.solve(factors).select(_VECTOR_COLUMNS))

    return materialize_with_cleanup(spark, solve_factors)


def with_new_users(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return a model for the users in ``ratings``, reusing the trained movie factors without retraining."""
    return replace(
        model, users=fold_in("user", ratings, model.movies, model.settings.reg)
    )
