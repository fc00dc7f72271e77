"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import skew_join
from reelkin.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in a materialized edge list (``node``, ``other``).

    Each round rehashes the nodes and contracts each one into the node with the lowest hash within two hops, which
    shrinks even a long path by a constant factor (Łącki, Mirrokni and Włodarczyk 2018).
    The final labels are then propagated back to the original nodes.
    """
    levels: list[tuple[DataFrame, int]] = []
    while n_edges := edges.count():
        min_label = F.min_by("label", F.xxhash64(F.lit(len(levels)), "label")).alias(
            "label"
        )
        neighbors = symmetrize_edges(edges).select(
            "node", F.explode(F.array("node", "other")).alias("other")
        )
        one_hop = (
            neighbors.toDF("node", "label")
            .groupBy("node")
            .agg(min_label)
            .toDF("other", "label")
        )
        mapping = materialize(
            skew_join(neighbors, one_hop, "other", table_rows=2 * n_edges)
            .groupBy("node")
            .agg(min_label)
        )
        levels.append((mapping, 2 * n_edges))
        for endpoint in ("node", "other"):
            edges = skew_join(
                edges, mapping.toDF(endpoint, "label"), endpoint, table_rows=2 * n_edges
            )
            edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
        non_loop_edges = edges.filter(F.col("node") != F.col("other"))
        sorted_endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges = materialize(non_loop_edges.select(*sorted_endpoints).distinct())

    labels, n_labels = levels.pop() if levels else (edges.toDF("node", "label"), 0)
    for mapping, max_nodes in reversed(levels):
        joined = skew_join(
            mapping, labels.toDF("label", "final"), "label", "left", table_rows=n_labels
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
        n_labels = max_nodes
    return labels
