"""Segments of users by the mix of genres they rate."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import array_sum
from reelkin.operators.catalog import explode_known_genres
from reelkin.operators.skew import NARROW_ROW_BYTES, skew_join
from reelkin.settings import MAX_TASKS, SEED, Limits
from reelkin.sources.scratch import materialize

# K-means draws its start per partition, so the partitioning depends on the data alone, not on the cluster.
_MIN_PARTITIONS = 4
_MAX_ITERATIONS = 50


def genre_shares(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, the ``shares`` of their distinct movies' genres, in the sorted order of all genres. They sum to 1."""
    genres = explode_known_genres(movies)
    all_genres = genres.agg(F.sort_array(F.collect_set("genre"))).scalar()
    numbered = genres.select(
        "movie_id", F.array_position(all_genres, F.col("genre")).alias("genre")
    )
    catalog = materialize(
        numbered.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    )
    n_movies, n_genres = catalog.agg(
        F.count("*"), F.coalesce(F.max(F.array_max("genres")), F.lit(1))
    ).first()

    rated = ratings.select("user_id", "movie_id").dropna().distinct()
    with_genres = skew_join(
        rated,
        catalog,
        "movie_id",
        table_rows=n_movies,
        row_bytes=NARROW_ROW_BYTES + 8 * n_genres,
    )
    total = F.sum(F.size("genres"))
    shares = [
        F.count_if(F.array_contains("genres", genre)) / total
        for genre in range(1, n_genres + 1)
    ]
    return with_genres.groupBy("user_id").agg(F.array(shares).alias("shares"))


def cluster_users_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster the users' genre shares into ``k`` segments, numbered from 0, by k-means.

    Users with the same shares enter as one weighted point. All segments are used if there are enough points.
    """
    users = materialize(genre_shares(ratings, movies))
    points = materialize(
        users.groupBy("shares").agg(F.count("*").cast("double").alias("weight"))
    )
    n_points = points.count()
    if n_points <= k:
        centers = [point.shares for point in points.orderBy("shares").take(k)]
        return users.withColumn(
            "segment", _nearest_center(centers)["segment"] if centers else F.lit(0)
        )

    needed = math.ceil(n_points / Limits.of(ratings.sparkSession).rows_per_task)
    arranged = points.repartition(
        min(MAX_TASKS, max(_MIN_PARTITIONS, needed)), "shares"
    ).sortWithinPartitions("shares")
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        weightCol="weight",
        predictionCol="segment",
    )
    model = k_means.fit(arranged.withColumn("features", array_to_vector("shares")))
    sizes = model.summary.clusterSizes
    centers = [
        center.tolist() for center, size in zip(model.clusterCenters(), sizes) if size
    ]
    if len(centers) == k:
        return model.transform(
            users.withColumn("features", array_to_vector("shares"))
        ).drop("features")
    return users.withColumn(
        "segment", _nearest_center(fill_empty_clusters(points, centers, k))["segment"]
    )


def fill_empty_clusters(
    points: DataFrame, centers: list[list[float]], k: int
) -> list[list[float]]:
    """Add the point farthest from all centers as a new one, until ``k`` centers each have a point nearest to them."""
    while len(centers) < k:
        farthest = points.orderBy(
            _nearest_center(centers)["distance"].desc(), "shares"
        ).first()
        centers = [*centers, farthest.shares]
        (used,) = points.agg(F.collect_set(_nearest_center(centers)["segment"])).first()
        centers = [centers[segment] for segment in sorted(used)]
    return centers


def _nearest_center(centers: list[list[float]]) -> Column:
    """The squared ``distance`` from a row's shares to the nearest center, and that center's ``segment``."""

    def measured(center: Column, segment: Column) -> Column:
        distance = array_sum(
            F.zip_with("shares", center, lambda a, b: (a - b) * (a - b))
        )
        return F.struct(distance.alias("distance"), segment.alias("segment"))

    return F.array_min(F.transform(F.lit(centers), measured))
