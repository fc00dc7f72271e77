"""User segments and recommendations derived from the user similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.components import symmetrize_edges, connected_components
from reelkin.operators.similarity.search import find_pairs_above_threshold
from reelkin.operators.similarity.sets import DuplicateSetGroups
from reelkin.operators.skew import skew_join, salted_join
from reelkin.operators.top import top_per_group
from reelkin.settings import TOP_N, NEAR_DUPLICATE_SIMILARITY
from reelkin.sources.scratch import materialize


class TwinGraph:
    """Exact similarity graph connecting all twins: users whose movie sets meet ``min_similarity``.

    Users with identical sets share a node, so a group of n duplicates needs one node instead of n * n edges.
    """

    def __init__(
        self, movie_sets: DataFrame, min_similarity: float = NEAR_DUPLICATE_SIMILARITY
    ) -> None:
        self._equal = DuplicateSetGroups(movie_sets)
        similar_pairs = find_pairs_above_threshold(self._equal.distinct, min_similarity)
        self._edges = materialize(
            similar_pairs.select("user_1", "user_2").toDF("node", "other")
        )

    def _lookup(
        self, rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        return skew_join(rows, lookup_df, on, how, table_rows=self._equal.n_users)

    def _links(self) -> DataFrame:
        """Return each edge in both directions, with the user count of its ``other`` node as ``n_twins``."""
        node_sizes = self._equal.groups.select("set_id", "n_copies").toDF(
            "other", "n_twins"
        )
        return self._lookup(symmetrize_edges(self._edges), node_sizes, "other")

    def segments(self) -> DataFrame:
        """Return each user's connected component (identified by its lowest user id), its size, and the user's degree."""
        degrees = self._links().groupBy("node").agg(F.sum("n_twins").alias("n_linked"))
        components = (
            connected_components(self._edges)
            .join(degrees, "node")
            .withColumnRenamed("node", "set_id")
        )
        users = self._lookup(self._equal.members, components, "set_id", "left").select(
            "user_id",
            F.coalesce("label", "set_id").alias("label"),
            (F.col("n_copies") - 1 + F.zeroifnull("n_linked")).alias("n_twins"),
        )
        segments = users.groupBy("label").agg(
            F.min("user_id").alias("segment_id"), F.count("*").alias("segment_size")
        )
        return self._lookup(users, segments, "label").select(
            "user_id", "segment_id", "segment_size", "n_twins"
        )

    def recommendations(self, n: int = TOP_N) -> DataFrame:
        """Return the top ``n`` movies outside each user's set, ranked by how many of their twins have them."""
        edges = self._links()
        for endpoint in ("node", "other"):
            edges = salted_join(
                edges,
                self._equal.distinct.toDF(endpoint, f"{endpoint}_movies"),
                [endpoint],
            )
        votes = (
            edges.select(
                "node",
                F.explode(F.array_except("other_movies", "node_movies")).alias(
                    "movie_id"
                ),
                "n_twins",
            )
            .groupBy("node", "movie_id")
            .agg(F.sum("n_twins").alias("n_twins"))
        )
        top_movies = top_per_group(votes, ["node"], [-F.col("n_twins"), "movie_id"], n)
        return self._equal.for_each_member(top_movies, "node", "user_id").select(
            "user_id", "rank", "movie_id", "n_twins"
        )
