"""Top-N maximum inner product search, without materializing the cross join of queries and candidates."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelkin.functions.arrays import (
    ListColumn,
    compress_sets,
    decompress_sets,
    flatten_values,
    list_lengths,
    to_matrix,
)
from reelkin.operators.als.parcels import apply_per_block
from reelkin.operators.skew import NARROW_ROW_BYTES, HotKeys, fits_broadcast
from reelkin.operators.top import top_per_group
from reelkin.settings import MAX_TASKS, Limits

_MATCH_SCHEMA = "id bigint, rank int, match bigint, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "rank": pa.int32(), "match": pa.int64(), "score": pa.float64()}
)
_EXCLUSION_DTYPE = np.dtype(
    [("id", np.int64), ("column", np.int64), ("match", np.int64)]
)
_SCORES_PER_CHUNK = 1_000_000
# Including its exclusions and results, a query uses as much memory as several candidates.
_QUERY_WEIGHT = 4


def find_top_matches(
    queries: DataFrame,
    n_queries: int,
    candidates: DataFrame,
    n_candidates: int,
    n_factors: int,
    n: int,
    excluded: DataFrame | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Return the exact top ``n`` per query as ``id``, ``rank``, ``match`` and ``score`` (dot product or cosine).

    Queries and candidates have an ``id`` and ``factors``; ``excluded`` has two columns, a query id and a candidate id.
    Both sides are hash-partitioned into blocks of bounded size. Each task scores a query block against a candidate
    block and returns only its top ``n`` per query. Candidates that are small enough are broadcast as a single block
    instead of being shuffled to each task.
    """
    limits = Limits.of(queries.sparkSession)
    by_broadcast = fits_broadcast(
        candidates, n_candidates, NARROW_ROW_BYTES + 4 * n_factors
    )
    n_columns = (
        1
        if by_broadcast
        else max(1, math.ceil(n_candidates / limits.vectors_per_block))
    )
    required_blocks = math.ceil(_QUERY_WEIGHT * n_queries / limits.vectors_per_block)
    parallelism = (
        min(limits.cores, math.ceil(n_queries * n_candidates / _SCORES_PER_CHUNK))
        // n_columns
    )
    n_rows = max(2, required_blocks, parallelism)
    n_tasks = min(n_rows * n_columns, MAX_TASKS)

    def fan_out(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1)))

    query_side = queries.select(
        "id",
        "factors",
        _block("id", n_rows).alias("row"),
        fan_out(n_columns).alias("column"),
    )
    if excluded is not None:
        query_side = query_side.join(
            _exclusion_sets(excluded, n_columns), ["id", "column"], "left"
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled = df.withColumn(
            "tile", (F.col("row") * n_columns + F.col("column")).cast("int")
        ).drop("row", "column")
        return tiled.repartitionById(n_tasks, "tile").groupBy("tile")

    def match(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _match_tile(query_block, candidate_block, n, cosine)

    candidate_side = candidates.select("id", "factors").toDF("match", "match_factors")
    if by_broadcast:
        broadcast = queries.sparkSession.sparkContext.broadcast(
            candidate_side.toArrow()
        )
        return group_by_tile(query_side).applyInArrow(
            lambda block: match(block, broadcast.value), _MATCH_SCHEMA
        )

    if n_rows > limits.cores:
        candidate_side = candidate_side.repartition(
            limits.tasks_for(n_rows * n_candidates), "match"
        )
    candidate_side = candidate_side.select(
        "*", fan_out(n_rows).alias("row"), _block("match", n_columns).alias("column")
    )
    matches = (
        group_by_tile(query_side)
        .cogroup(group_by_tile(candidate_side))
        .applyInArrow(match, _MATCH_SCHEMA)
    )
    return (
        matches
        if n_columns == 1
        else top_per_group(matches, ["id"], [-F.col("score"), "match"], n)
    )


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _exclusion_sets(excluded: DataFrame, n_columns: int) -> DataFrame:
    """Build a compressed set of ``excluded`` candidates for each query ``id`` and candidate block (``column``).

    Pairs of hot query ids are deduplicated map-side first, and their candidate blocks are spread across tasks.
    """
    pairs = excluded.toDF("id", "match").dropna()
    hot_keys = HotKeys.of(pairs, ["id"])
    if hot_keys.n_keys:
        pairs = hot_keys.ordinary(pairs).union(hot_keys.crowded(pairs).distinct())
    n_blocks = Limits.of(pairs.sparkSession).tasks_for(
        hot_keys.other_rows + hot_keys.total_rows
    )
    assigned_pairs = pairs.withColumn("column", _block("match", n_columns))
    assigned_pairs = assigned_pairs.withColumn(
        "block", F.pmod(F.hash("id", "column"), F.lit(n_blocks))
    )
    schema = "id bigint, column bigint, excluded binary"
    return apply_per_block(
        assigned_pairs,
        n_blocks,
        _EXCLUSION_DTYPE,
        ["id", "match"],
        _aggregate_exclusions,
        schema,
    )


def _aggregate_exclusions(pairs: pa.Table) -> pa.Table:
    sets = pairs.group_by(["id", "column"], use_threads=False).aggregate(
        [("match", "distinct")]
    )
    return sets.select(["id", "column"]).append_column(
        "excluded", compress_sets(sets["match_distinct"])
    )


def _match_tile(
    queries: pa.Table, candidates: pa.Table, n: int, cosine: bool
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_ARROW_SCHEMA.empty_table()
    candidates = candidates.sort_by("match")
    candidate_ids = pd.Index(candidates["match"].to_numpy())
    candidate_matrix = _to_factor_matrix(candidates["match_factors"], cosine)
    results = []
    for batch in queries.to_batches(max(1, _SCORES_PER_CHUNK // len(candidate_ids))):
        scores = _to_factor_matrix(batch["factors"], cosine) @ candidate_matrix.T
        if "excluded" in batch.column_names:
            exclusion_sets = decompress_sets(batch["excluded"].drop_null())
            excluded_rows = np.repeat(
                np.flatnonzero(batch["excluded"].is_valid()),
                list_lengths(exclusion_sets),
            )
            excluded_columns = candidate_ids.get_indexer(flatten_values(exclusion_sets))
            scores[
                excluded_rows[excluded_columns >= 0],
                excluded_columns[excluded_columns >= 0],
            ] = -np.inf
        top_indices = _top_n_indices(scores, min(n, len(candidate_ids)))
        query_idx, position = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        match_idx = top_indices[query_idx, position]
        data = [
            batch["id"].take(query_idx),
            position + 1,
            candidate_ids.values[match_idx],
            scores[query_idx, match_idx],
        ]
        results.append(pa.table(data, schema=_MATCH_ARROW_SCHEMA))
    return pa.concat_tables(results)


def _to_factor_matrix(factors: ListColumn, normalize: bool) -> np.ndarray:
    matrix = to_matrix(factors)
    if not normalize:
        return matrix
    norms = np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of the ``n`` highest scores in each row, in descending score order."""
    top_indices = np.sort(np.argpartition(scores, -n, axis=1)[:, -n:], axis=1)
    order = np.argsort(
        -np.take_along_axis(scores, top_indices, axis=1), axis=1, stable=True
    )
    return np.take_along_axis(top_indices, order, axis=1)
