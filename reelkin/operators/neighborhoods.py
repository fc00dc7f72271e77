"""Neighborhood collaborative filtering: user-based rating prediction and item-based top-n recommendation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.scores import rmse
from reelkin.operators.pairs import PairComparison
from reelkin.operators.similarity.neighbors import similar_movies
from reelkin.operators.similarity.search import similarity_join
from reelkin.operators.similarity.sets import FINGERPRINT_COLUMNS
from reelkin.operators.skew import (
    NARROW_ROW_BYTES,
    fits_broadcast,
    skew_join,
    disable_broadcast,
    salted_join,
)
from reelkin.operators.splits import (
    held_out,
    held_out_split_names,
    select_split,
    filter_valid_ratings,
)
from reelkin.operators.top import top_per_group
from reelkin.settings import TOP_N, Limits
from reelkin.sources.schemas import RATING_COLUMNS
from reelkin.sources.scratch import materialize_with_cleanup, materialize

TWIN_DISTANCE = 0.5

# Size of one neighbor entry: an int32 index and a float64 similarity.
_NEIGHBOR_BYTES = 12


def predict_from_twins(
    split_ratings: DataFrame, max_distance: float = TWIN_DISTANCE
) -> DataFrame:
    """Return valid held-out rows with a ``prediction`` and ``n_twins``, the count of twins rating the movie in train.

    Twins are users whose training movie sets are closer than ``max_distance`` and whose ratings correlate positively.
    The prediction is the user's mean plus the correlation-weighted average of the twins' mean-centered ratings.
    Users with identical training ratings are deduplicated into one *profile*, so each group is computed only once.
    """
    ratings = materialize(filter_valid_ratings(split_ratings))
    cells = materialize(
        select_split(ratings, "train")
        .groupBy("user_id", "movie_id")
        .agg(F.avg("rating").alias("rating"))
    )
    users = _build_user_profiles(cells)
    profiles = users.where(F.col("user_id") == F.col("profile"))
    cells = materialize(
        cells.join(
            disable_broadcast(profiles.select("user_id", "mean", "n_copies")), "user_id"
        )
    )

    eval_rows = materialize(
        skew_join(
            held_out(ratings),
            users.select("user_id", "profile", "mean"),
            "user_id",
            "left",
        )
    )
    pairs_to_score = materialize(
        eval_rows.select("profile", "movie_id").dropna().distinct()
    )
    twin_edges = materialize(_build_twin_edges(cells, profiles, max_distance))
    centered = cells.select(
        F.col("user_id").alias("twin"),
        "movie_id",
        "n_copies",
        F.expr("rating - mean AS offset"),
    )
    n_twins = F.col("n_copies") - (F.col("twin") == F.col("profile")).cast("int")
    weight = n_twins * F.col("pearson")
    weighted_offsets = (
        salted_join(twin_edges, pairs_to_score, ["profile"])
        .join(disable_broadcast(centered), ["twin", "movie_id"])
        .groupBy("profile", "movie_id")
        .agg(
            F.sum(n_twins).alias("n_twins"),
            (F.sum(weight * F.col("offset")) / F.sum(weight)).alias("offset"),
        )
    )
    return skew_join(
        eval_rows, materialize(weighted_offsets), ["profile", "movie_id"], "left"
    ).select(
        "split",
        *RATING_COLUMNS,
        F.zeroifnull("n_twins").alias("n_twins"),
        (F.col("mean") + F.zeroifnull("offset")).alias("prediction"),
    )


def _build_user_profiles(cells: DataFrame) -> DataFrame:
    """Return each user's ``mean`` rating, a ``varies`` flag for non-constant ratings, ``profile`` and ``n_copies``.

    Users with identical ratings form a group; ``profile`` is its minimum user id and ``n_copies`` is its size.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(name), "movie_id", "rating")).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
    has_variance = (F.min("rating") < F.max("rating")).alias("varies")
    users = materialize(
        cells.groupBy("user_id").agg(
            F.avg("rating").alias("mean"), has_variance, *hashes
        )
    )
    groups = users.groupBy(FINGERPRINT_COLUMNS).agg(
        F.min("user_id").alias("profile"), F.count("*").alias("n_copies")
    )
    return materialize(
        skew_join(users, groups, FINGERPRINT_COLUMNS, table_rows=users.count()).drop(
            *FINGERPRINT_COLUMNS
        )
    )


def _build_twin_edges(
    cells: DataFrame, profiles: DataFrame, max_distance: float
) -> DataFrame:
    """Return symmetric (``profile``, ``twin``, ``pearson``) edges.

    A profile shared by several users gets a self-loop, unless its ratings are constant.
    """
    movie_sets = cells.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movies")
    )
    correlated = (
        PairComparison(similarity_join(movie_sets, max_distance), cells)
        .measures()
        .where(F.col("pearson") > 0)
    )
    both_directions = F.stack(F.lit(2), "user_1", "user_2", "user_2", "user_1").alias(
        "profile", "twin"
    )
    self_loops = profiles.where(F.col("varies") & (F.col("n_copies") > 1)).select(
        "profile", "profile", F.lit(1.0)
    )
    return correlated.select(both_directions, "pearson").union(self_loops)


def twin_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE per held-out split, over all predicted rows and over those where a twin rated the movie."""
    prediction = F.col("prediction")
    rating = F.col("rating")
    twin_prediction = F.when(F.col("n_twins") > 0, prediction)
    errors = predictions.groupBy("split").agg(
        F.count(prediction).alias("n_scored"),
        rmse(prediction, rating).alias("rmse"),
        F.count(twin_prediction).alias("n_with_twin"),
        rmse(twin_prediction, rating).alias("rmse_with_twin"),
    )
    return (
        held_out_split_names(predictions.sparkSession)
        .join(errors, "split", "left")
        .fillna(0, ["n_scored", "n_with_twin"])
    )


def recommend_item_based(
    train: DataFrame, n: int = TOP_N, n_neighbors: int = TOP_N
) -> DataFrame:
    """Return each user's top ``n`` unseen movies, with a ``score`` and the seen movie that contributed most to it.

    Each seen movie adds its Jaccard similarity, computed on user sets, to the scores of its ``n_neighbors`` nearest
    movies (Deshpande and Karypis 2004). Scores are compared at nine decimal places, with ties broken by ascending id.
    """
    interactions = materialize(train.select("user_id", "movie_id").dropna().distinct())
    neighbors = materialize_with_cleanup(
        train.sparkSession, lambda: similar_movies(interactions, 1, n_neighbors)
    )
    n_movies = neighbors.where(F.col("rank") == 1).count()
    if fits_broadcast(
        neighbors, n_movies, NARROW_ROW_BYTES + _NEIGHBOR_BYTES * n_neighbors
    ):
        return _recommend_by_broadcast(interactions, neighbors, n, n_neighbors)
    return _recommend_by_join(interactions, neighbors, n, n_neighbors)


def _recommend_by_broadcast(
    interactions: DataFrame, neighbors: DataFrame, n: int, n_neighbors: int
) -> DataFrame:
    """Score each user's history against a broadcast neighbor table, without exploding to one row per neighbor."""
    spark = interactions.sparkSession
    table = neighbors.select("movie_id", "rank", "neighbor_id", "jaccard").toArrow()
    ids, row_idx = np.unique(table["movie_id"].to_numpy(), return_inverse=True)
    neighbor_idx = np.zeros((len(ids), n_neighbors), np.int32)
    similarities = np.zeros((len(ids), n_neighbors))
    pos = row_idx, table["rank"].to_numpy() - 1
    neighbor_idx[pos], similarities[pos] = (
        np.searchsorted(ids, table["neighbor_id"].to_numpy()),
        table["jaccard"].to_numpy(),
    )
    broadcast_neighbors = spark.sparkContext.broadcast(
        (ids, neighbor_idx, similarities)
    )
    (_, user_type), (_, movie_type) = interactions.dtypes
    schema = {
        "user_id": user_type,
        "rank": "int",
        "movie_id": movie_type,
        "score": "double",
        "because_of": movie_type,
    }

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, neighbor_idx, similarities = broadcast_neighbors.value
        movie_index = pd.Index(ids)
        for batch in batches:
            recommendations = []
            for user_id, history in zip(batch["user_id"].to_numpy(), batch["movies"]):
                seen_idx = movie_index.get_indexer(history.values.to_numpy())
                seen_idx = np.sort(seen_idx[seen_idx >= 0])
                top_idx, scores, source_idx = _top_candidates(
                    seen_idx, neighbor_idx[seen_idx], similarities[seen_idx], n
                )
                ranks = np.arange(1, len(top_idx) + 1, dtype=np.int32)
                recommendations.append(
                    (
                        np.full(len(top_idx), user_id),
                        ranks,
                        ids[top_idx],
                        scores,
                        ids[source_idx],
                    )
                )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*recommendations)],
                names=list(schema),
            )

    by_user = interactions.repartition(
        Limits.of(spark).tasks_for(interactions.count()), "user_id"
    )
    histories = by_user.groupBy("user_id").agg(
        F.collect_list("movie_id").alias("movies")
    )
    return histories.mapInArrow(
        recommend, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )


def _top_candidates(
    seen_idx: np.ndarray, neighbor_idx: np.ndarray, similarities: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one user's top ``n`` movie indices, their scores, and the seen movie that contributed most to each.

    Movie ``seen_idx[i]`` contributes ``similarities[i]`` to ``neighbor_idx[i]``. ``seen_idx`` must be sorted ascending.
    """
    if not len(seen_idx):
        return seen_idx, np.empty(0), seen_idx
    codes, candidates = pd.factorize(neighbor_idx.ravel())
    scores = np.bincount(codes, similarities.ravel())
    rounded = np.rint(scores * 1e9)
    top_codes = np.flatnonzero((scores > 0) & ~np.isin(candidates, seen_idx))
    if len(top_codes) > n > 0:
        top_codes = top_codes[
            rounded[top_codes] >= np.partition(rounded[top_codes], -n)[-n]
        ]
    top_codes = top_codes[np.lexsort((candidates[top_codes], -rounded[top_codes]))[:n]]

    code_to_column = np.full(len(candidates), len(top_codes))
    code_to_column[top_codes] = np.arange(len(top_codes))
    contributions = np.zeros((len(seen_idx), len(top_codes) + 1))
    np.put_along_axis(
        contributions,
        code_to_column[codes].reshape(similarities.shape),
        similarities,
        axis=1,
    )
    return (
        candidates[top_codes],
        scores[top_codes],
        seen_idx[contributions[:, :-1].argmax(axis=0)],
    )


def _recommend_by_join(
    interactions: DataFrame, neighbors: DataFrame, n: int, n_neighbors: int
) -> DataFrame:
    """Compute the same recommendations with joins when the neighbor table is too large to broadcast."""
    # Rank each candidate's source movies by descending similarity, so that min("giver") finds the top contributor.
    # Each movie also gets a self-loop with rank 0, which flags candidates the user has already seen.
    similarity_window = Window.partitionBy("neighbor_id").orderBy(
        F.desc("jaccard"), "movie_id"
    )
    ranked_edges = materialize(
        neighbors.withColumn("giver", F.row_number().over(similarity_window))
    )
    edge = F.struct("neighbor_id", "giver", "jaccard")
    edges_by_movie = materialize(
        ranked_edges.groupBy("movie_id").agg(F.collect_list(edge).alias("gifts"))
    )
    self_loop = F.struct(
        F.col("movie_id").alias("neighbor_id"),
        F.lit(0).alias("giver"),
        F.lit(0.0).alias("jaccard"),
    )

    by_user = interactions.repartition(
        Limits.of(interactions.sparkSession).tasks_for(
            interactions.count() * n_neighbors // 10
        ),
        "user_id",
    )
    scored = (
        skew_join(
            by_user,
            edges_by_movie,
            "movie_id",
            row_bytes=NARROW_ROW_BYTES + 32 * n_neighbors,
        )
        .select("user_id", F.inline(F.array_append("gifts", self_loop)))
        .groupBy("user_id", "neighbor_id")
        .agg(F.sum("jaccard").alias("score"), F.min("giver").alias("giver"))
        .where(F.col("giver") > 0)
    )
    top_movies = materialize(
        top_per_group(
            scored, ["user_id"], [-F.rint(F.col("score") * 1e9), "neighbor_id"], n
        )
    )
    source_movies = ranked_edges.select(
        "neighbor_id", "giver", F.col("movie_id").alias("because_of")
    )
    with_sources = skew_join(top_movies, source_movies, ["neighbor_id", "giver"])
    return with_sources.select(
        "user_id", "rank", F.col("neighbor_id").alias("movie_id"), "score", "because_of"
    )
