"""A trained factor model: one vector per user and per movie, whose dot product is the score."""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.scores import dot, pack_vector
from reelkin.operators.als.matching import find_top_matches
from reelkin.operators.skew import NARROW_ROW_BYTES, skew_join
from reelkin.settings import NEIGHBORS, SEED, TOP_N
from reelkin.sources.files import StoredPath, require_input
from reelkin.sources.published import COMMIT_MARKER
from reelkin.sources.tables import create_local_df, write_parquet

VECTOR_SCHEMA = "id bigint, n_ratings bigint, factors array<float>"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters, with the best known defaults. ``reg`` is scaled by each user's and movie's rating count."""

    rank: int = 100
    reg: float = 0.05
    max_iter: int = 20
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.rank, self.reg, self.max_iter) <= 0:
            raise ValueError(
                f"Rank, regularization and iterations must be positive, got {asdict(self)}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Trained ALS model. ``users`` and ``movies`` are materialized tables of ``id``, ``n_ratings`` and ``factors``."""

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings

    @cached_property
    def n_users(self) -> int:
        return self.users.count()

    @cached_property
    def n_movies(self) -> int:
        return self.movies.count()

    def vectors(self) -> DataFrame:
        """Return the union of user and movie vectors, labeled by ``kind``."""
        users = self.users.select(F.lit("user").alias("kind"), "*")
        return users.unionByName(self.movies.select(F.lit("movie").alias("kind"), "*"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column, dropping rows whose user or movie is not in the model."""
        scored = df
        row_bytes = NARROW_ROW_BYTES + 4 * self.settings.rank
        for kind, vectors, count in (
            ("user", self.users, self.n_users),
            ("movie", self.movies, self.n_movies),
        ):
            factors = vectors.select("id", pack_vector(F.col("factors"))).toDF(
                f"{kind}_id", f"{kind}_factors"
            )
            scored = skew_join(
                scored, factors, f"{kind}_id", table_rows=count, row_bytes=row_bytes
            )
        return scored.select(
            *df.columns,
            dot(F.col("user_factors"), F.col("movie_factors")).alias("prediction"),
        )

    def recommend(self, n: int = TOP_N, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` movies for each user in the model, excluding the (user, movie) pairs in ``exclude``.

        Exclusions are applied before ranking, so a user gets fewer than ``n`` only if too few movies remain.
        """
        excluded = None if exclude is None else exclude.select("user_id", "movie_id")
        matches = find_top_matches(
            self.users,
            self.n_users,
            self.movies,
            self.n_movies,
            self.settings.rank,
            n,
            excluded,
        )
        return matches.toDF("user_id", "rank", "movie_id", "score")

    def similar_movies(self, n: int = NEIGHBORS) -> DataFrame:
        """Return each movie with its ``n`` nearest ``neighbors`` and their cosine ``similarities``."""
        movies_and_count = (self.movies, self.n_movies)
        self_pairs = self.movies.select("id", "id")
        matches = find_top_matches(
            *movies_and_count,
            *movies_and_count,
            self.settings.rank,
            n,
            self_pairs,
            cosine=True,
        )
        ranked = F.sort_array(F.collect_list(F.struct("rank", "match", "score"))).alias(
            "ranked"
        )
        neighbors = matches.groupBy("id").agg(ranked)
        row_bytes = (1 + n) * NARROW_ROW_BYTES
        return skew_join(
            self.movies,
            neighbors,
            "id",
            "left",
            table_rows=self.n_movies,
            row_bytes=row_bytes,
        ).select(
            F.col("id").alias("movie_id"),
            "n_ratings",
            "factors",
            F.coalesce("ranked.match", F.array()).alias("neighbors"),
            F.coalesce("ranked.score", F.array()).alias("similarities"),
        )

    def save(self, path: str) -> None:
        """Save the model to a directory that does not already contain one. An interrupted save can be retried."""
        spark = self.users.sparkSession
        if self.is_saved(spark, path):
            raise FileExistsError(f"There is already a model at {path}")
        write_parquet(self.users, f"{path}/users")
        write_parquet(self.movies, f"{path}/movies")
        settings = create_local_df(
            spark,
            [astuple(self.settings)],
            "rank int, reg double, max_iter int, seed bigint",
        )
        write_parquet(settings, f"{path}/settings")
        StoredPath(spark, f"{path}/{COMMIT_MARKER}").touch()

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return StoredPath(spark, f"{path}/{COMMIT_MARKER}").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        require_input(spark, f"{path}/{COMMIT_MARKER}", "a completely saved model")
        users, movies = (
            spark.read.schema(VECTOR_SCHEMA).parquet(f"{path}/{name}")
            for name in ("users", "movies")
        )
        return cls(
            users, movies, AlsSettings(*spark.read.parquet(f"{path}/settings").first())
        )
