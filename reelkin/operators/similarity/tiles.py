"""Tiled all-pairs set comparison that avoids generating a row for every pair.

The sets in a bucket are hash-partitioned into blocks of bounded size. A *tile* is a pair of blocks: one task computes
all its intersection sizes as a matrix product and emits only the required rows, such as the pairs above a threshold.
Each set is replicated to every tile of its block, so sets are compressed before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.arrays import (
    compress_sets,
    decompress_sets,
    positions_in_runs,
    run_starts,
    unpack,
)
from reelkin.operators.similarity.overlaps import compute_intersection_sizes
from reelkin.operators.skew import skew_join
from reelkin.settings import MAX_TASKS, Limits

_PAIR_SCHEMA = "id_1 bigint, id_2 bigint, common_count bigint, jaccard double"

_TILES_PER_MERGE = 16

# Blocks are shuffled in bundles, so a set is replicated once per bundle it is compared with rather than once per block.
_MAX_BLOCKS_PER_BUNDLE = 32
_TILES_PER_CORE = 12
# Number of elements per side that a task decompresses at a time.
_ELEMENTS_AT_ONCE = 2_000_000


class Tile(NamedTuple):
    """Intersection sizes ``common[i, j]`` of the left and right sets. A diagonal tile has the same sets on both sides."""

    bucket: int
    left_block: int
    right_block: int
    left_ids: np.ndarray
    left_sizes: np.ndarray
    right_ids: np.ndarray
    right_sizes: np.ndarray
    common: np.ndarray

    @property
    def is_diagonal(self) -> bool:
        return self.left_block == self.right_block

    def jaccard(self) -> np.ndarray:
        return self.common / np.maximum(
            self.left_sizes[:, None] + self.right_sizes - self.common, 1
        )

    def overlapping_once(self) -> np.ndarray:
        return np.triu(self.common > 0) if self.is_diagonal else self.common > 0


_TILE_KEY = Tile._fields[:3]
_TILE_ARRAYS = Tile._fields[3:]


class TileReducer(NamedTuple):
    """A function that reduces a tile to output rows, together with their schema."""

    schema: str
    rows: Callable[[Tile], pa.Table]


class BlockAssignment(NamedTuple):
    """A set's block within its bucket, and the inclusive range of blocks it must be compared with."""

    block: Column
    first_met: Column
    last_met: Column

    @classmethod
    def by_hash(cls, n_blocks: Column | int) -> BlockAssignment:
        """Hash-partition sets into blocks for an all-pairs comparison."""
        return cls(
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)), F.lit(0), F.lit(n_blocks) - 1
        )


def make_threshold_reducer(threshold: float, limit: int | None = None) -> TileReducer:
    """Build a reducer that emits the overlapping pairs ``id_1 < id_2`` with a similarity of at least ``threshold``.

    With ``limit``, only the top ``limit`` pairs of each tile are emitted.
    """

    def reduce_tile(tile: Tile) -> pa.Table:
        similarity = tile.jaccard()
        mask = tile.overlapping_once() & (similarity >= threshold)
        if limit and mask.sum() > limit:
            mask &= similarity >= np.partition(similarity[mask], -limit)[-limit]
        left_idx, right_idx = np.nonzero(mask)
        ids = np.sort([tile.left_ids[left_idx], tile.right_ids[right_idx]], axis=0)
        pairs = _build_pair_table(ids[0], ids[1], tile.common[mask], similarity[mask])
        return (
            pairs.sort_by(_similarity_sort_keys("id_1", "id_2")).slice(0, limit)
            if limit
            else pairs
        )

    return TileReducer(_PAIR_SCHEMA, reduce_tile)


def make_top_neighbors_reducer(n: int) -> TileReducer:
    """Build a reducer that emits the ``n`` nearest neighbors ``id_2`` of each set ``id_1`` within a tile."""

    def select_neighbors(
        ids: np.ndarray,
        neighbor_ids: np.ndarray,
        common_counts: np.ndarray,
        similarity: np.ndarray,
    ) -> pa.Table:
        k = min(n, len(neighbor_ids))
        mask = (common_counts > 0) & (
            similarity >= np.partition(similarity, -k, axis=1)[:, [-k]]
        )
        row_idx, col_idx = np.nonzero(mask)
        pairs = _build_pair_table(
            row_idx,
            neighbor_ids[col_idx],
            common_counts[row_idx, col_idx],
            similarity[row_idx, col_idx],
        )
        ranked = pairs.sort_by(
            [("id_1", "ascending"), *_similarity_sort_keys("id_2")]
        ).set_column(0, "id_1", [ids[row_idx]])
        return ranked.filter(positions_in_runs(np.bincount(row_idx)) < n)

    def reduce_tile(tile: Tile) -> pa.Table:
        similarity = tile.jaccard()
        forward_pairs = select_neighbors(
            tile.left_ids, tile.right_ids, tile.common, similarity
        )
        if tile.is_diagonal:
            return forward_pairs
        return pa.concat_tables(
            [
                forward_pairs,
                select_neighbors(
                    tile.right_ids, tile.left_ids, tile.common.T, similarity.T.copy()
                ),
            ]
        )

    return TileReducer(_PAIR_SCHEMA, reduce_tile)


def choose_block_count(spark: SparkSession, n_sets: int) -> int:
    """Return a block count large enough to bound the block size and give every core at least one tile."""
    limits = Limits.of(spark)
    return max(
        math.ceil(n_sets / limits.sets_per_block), math.isqrt(2 * limits.cores - 1)
    )


class SizeSortedBlocks:
    """Materialized sets (``id``, ``size``, distinct ``elements``) in blocks of ascending size, for an exact search.

    The similarity of two sets is at most the ratio of their sizes, so each set is compared only with the blocks that
    contain a size within a factor of ``threshold`` of its own (length filtering). At most ``n_pairs`` pairs are compared.
    """

    def __init__(self, sets: DataFrame, threshold: float) -> None:
        # The histogram is small enough to collect: sets with e elements in total have fewer than sqrt(2e) distinct sizes.
        histogram = sets.groupBy("size").count().toArrow().sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        self._sets, self._threshold = sets, threshold
        self.n_sets = int(counts.sum())
        self.n_elements = int(counts @ sizes)
        self._per_block = (
            math.ceil(self.n_sets / choose_block_count(sets.sparkSession, self.n_sets))
            or 1
        )

        n_smaller = np.append(0, np.cumsum(counts))
        min_match_sizes = np.floor(sizes * threshold)
        first_blocks = (
            n_smaller[np.searchsorted(sizes, min_match_sizes)] // self._per_block
        )
        last_blocks = (
            n_smaller[np.searchsorted(min_match_sizes, sizes, "right")] - 1
        ) // self._per_block
        self._by_size = pa.table(
            {
                "size": sizes,
                "n_equal": counts,
                "n_smaller": n_smaller[:-1],
                "first": first_blocks,
                "last": last_blocks,
            }
        )
        self.n_pairs = (
            int(counts @ (last_blocks - first_blocks + 1)) * self._per_block // 2
        )

    def compare(self, reducer: TileReducer) -> DataFrame:
        spark = self._sets.sparkSession
        threshold = self._threshold
        limits = Limits.of(spark)
        size_lookup = spark.createDataFrame(self._by_size)
        members = skew_join(
            self._sets, size_lookup, "size", table_rows=len(self._by_size)
        ).withColumn("bucket", F.lit(0))
        n_blocks = self.n_sets / self._per_block
        n_bundles = math.isqrt(2 * _TILES_PER_CORE * limits.cores)
        bundle_size = min(math.ceil(n_blocks / n_bundles), _MAX_BLOCKS_PER_BUNDLE) or 1
        block = F.floor(
            (F.col("n_smaller") + F.pmod(F.xxhash64("id"), "n_equal")) / self._per_block
        )
        assignment = BlockAssignment(
            *(
                F.floor(block_idx / bundle_size)
                for block_idx in (block, F.col("first"), F.col("last"))
            )
        )
        n_tiles = (
            math.ceil(
                self.n_pairs / (bundle_size * self._per_block) ** 2
                + n_blocks / bundle_size / 2
            )
            or 1
        )

        def compare_bundles(left: pa.Table, right: pa.Table) -> pa.Table:
            results = list(
                map(
                    reducer.rows,
                    _generate_tiles_by_size(
                        left, right, threshold, limits.sets_per_block
                    ),
                )
            )
            return pa.concat_tables(results) if results else pa.table({})

        return apply_per_tile(
            compress_elements(members),
            assignment,
            n_tiles,
            compare_bundles,
            reducer.schema,
        )


def _generate_tiles_by_size(
    left: pa.Table, right: pa.Table, threshold: float, max_sets: int
) -> Iterator[Tile]:
    """Yield tiles of bounded size from two bundles of compressed sets, skipping those that fail the length filter."""
    left_blocks = _split_by_size(left, max_sets)
    right_blocks = left_blocks if right is left else _split_by_size(right, max_sets)
    for i, smaller in enumerate(left_blocks):
        for larger in right_blocks[i if right is left else 0 :]:
            if smaller["size"][-1].as_py() >= math.floor(
                larger["size"][0].as_py() * threshold
            ):
                yield _build_tile(smaller, larger)._replace(
                    left_block=0, right_block=int(larger is not smaller)
                )


def _split_by_size(sets: pa.Table, max_sets: int) -> list[pa.Table]:
    """Sort sets by size and split them into blocks, balanced by element count for large sets and row count for small."""
    sets = sets.sort_by("size")
    weights = np.maximum(sets["size"].to_numpy() / _ELEMENTS_AT_ONCE, 1 / max_sets)
    block_ids = run_starts(weights) // (weights.sum() / math.ceil(weights.sum()))
    _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
    return [sets.slice(start, length) for start, length in zip(starts, lengths)]


def compare_in_buckets(
    members: DataFrame, assignment: BlockAssignment, n_tiles: int, reducer: TileReducer
) -> DataFrame:
    """Compare sets (``id``, ``size``, ``elements``) within each ``bucket`` and apply ``reducer`` to each assigned tile."""
    members = compress_elements(members)
    return apply_per_tile(
        members,
        assignment,
        n_tiles,
        lambda *sides: reducer.rows(_build_tile(*sides)),
        reducer.schema,
    )


def apply_per_tile(
    members: DataFrame,
    assignment: BlockAssignment,
    n_tiles: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right sets of each tile.

    ``n_tiles`` is an estimate of the tile count. For a diagonal tile, both arguments are the same object.
    """
    cores = Limits.of(members.sparkSession).cores
    n_tasks = min(n_tiles, max(4 * cores, n_tiles // 8), MAX_TASKS)
    if n_tiles > 100 * cores:
        # Repartition first: replicating each set this many times would overload the few input tasks.
        members = members.repartition(n_tasks, "bucket", "id")
    own_block = assignment.block
    other_block = F.col("other")
    left = F.least(own_block, other_block)
    right = F.greatest(own_block, other_block)
    # Number each bucket's tiles consecutively and assign them to tasks round-robin.
    tile_idx = F.hash("bucket") + F.floor(right * (right + 1) / 2) + left
    replicated = members.withColumn(
        "other", F.explode(F.sequence(assignment.first_met, assignment.last_met))
    ).select(
        F.pmod(tile_idx, F.lit(n_tasks)).cast("int").alias("task"),
        "bucket",
        left.alias("left_block"),
        right.alias("right_block"),
        (own_block == left).alias("is_left"),
        "id",
        "size",
        "elements",
    )

    def compare(sets: pa.Table) -> pa.Table:
        _, left_block, right_block = _tile_key(sets)
        left_sets = sets.filter(sets["is_left"])
        right_sets = (
            left_sets
            if left_block == right_block
            else sets.filter(~sets["is_left"].to_numpy())
        )
        return (
            func(left_sets, right_sets)
            if len(left_sets) and len(right_sets)
            else pa.table({})
        )

    by_tile = replicated.repartitionById(n_tasks, "task").groupBy(
        "task", "bucket", "left_block", "right_block"
    )
    return by_tile.applyInArrow(compare, schema)


def compress_elements(sets: DataFrame) -> DataFrame:
    """Compress the ``elements`` column into the binary format read by ``decompress_sets``."""

    @F.arrow_udf("binary")
    def compress(elements: pa.Array) -> pa.Array:
        return compress_sets(elements)

    return sets.withColumn("elements", compress("elements"))


def compare_sharded(
    sharded_sets: DataFrame, n_sets: int, n_shards: int, reducer: TileReducer
) -> DataFrame:
    """Apply ``reducer`` to all pairs of sets that are sharded by element because they are too large for a single row.

    ``sharded_sets`` has one row per set and shard: the set's ``id`` and total ``size``, the shard as ``bucket``, and the
    ``elements`` in that shard. Intersection sizes are additive across shards, so tiles are computed per shard and then
    summed in a tree aggregation.
    """
    n_blocks = choose_block_count(sharded_sets.sparkSession, n_sets)
    tiles_per_shard = math.comb(n_blocks + 1, 2)
    initial_reducer = reducer if n_shards == 1 else _TILE_SERIALIZER
    tiles = compare_in_buckets(
        sharded_sets,
        BlockAssignment.by_hash(n_blocks),
        tiles_per_shard * n_shards,
        initial_reducer,
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _TILES_PER_MERGE)
        tiles = _merge_shards(
            tiles,
            min(MAX_TASKS, tiles_per_shard * n_shards),
            reducer if n_shards == 1 else _TILE_SERIALIZER,
        )
    return tiles


def _merge_shards(tiles: DataFrame, n_tasks: int, reducer: TileReducer) -> DataFrame:
    def merge(partial_tiles: pa.Table) -> pa.Table:
        return reducer.rows(_sum_partial_tiles(partial_tiles))

    key_columns = _TILE_KEY
    regrouped = tiles.withColumn(
        "bucket", F.floor(F.col("bucket") / _TILES_PER_MERGE)
    ).repartition(n_tasks, *key_columns)
    return regrouped.groupBy(*key_columns).applyInArrow(merge, reducer.schema)


def _serialize_tile(tile: Tile) -> pa.Table:
    key_columns = {name: [getattr(tile, name)] for name in _TILE_KEY}
    return pa.table(
        key_columns | {name: [getattr(tile, name).tobytes()] for name in _TILE_ARRAYS}
    )


_TILE_SERIALIZER = TileReducer(
    ", ".join(
        [f"{name} bigint" for name in _TILE_KEY]
        + [f"{name} binary" for name in _TILE_ARRAYS]
    ),
    _serialize_tile,
)


def _tile_key(table: pa.Table) -> list[int]:
    return [table[name][0].as_py() for name in _TILE_KEY]


def _sum_partial_tiles(partial_tiles: pa.Table) -> Tile:
    """Sum the partial tiles emitted by ``_TILE_SERIALIZER``. Each contains only the sets present in its shard."""

    def index_sets(side: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        all_ids, lengths = unpack(partial_tiles[f"{side}_ids"], np.int64)
        unique_ids, first_idx, inverse = np.unique(
            all_ids, return_index=True, return_inverse=True
        )
        return (
            unique_ids,
            unpack(partial_tiles[f"{side}_sizes"], np.int64)[0][first_idx],
            np.split(inverse, run_starts(lengths)[1:]),
        )

    (*left, left_indices), (*right, right_indices) = index_sets("left"), index_sets(
        "right"
    )
    common_counts = np.zeros((len(left[0]), len(right[0])), np.int64)
    for row_idx, col_idx, counts in zip(
        left_indices, right_indices, partial_tiles["common"]
    ):
        common_counts[np.ix_(row_idx, col_idx)] += np.frombuffer(
            counts.as_py(), np.int64
        ).reshape(len(row_idx), len(col_idx))
    return Tile(*_tile_key(partial_tiles), *left, *right, common_counts)


def _build_tile(left: pa.Table, right: pa.Table) -> Tile:
    common_counts = compute_intersection_sizes(
        decompress_sets(left["elements"]), decompress_sets(right["elements"])
    )
    if right is left:
        np.fill_diagonal(common_counts, 0)
    ids_and_sizes = [
        side[name].to_numpy().astype(np.int64)
        for side in (left, right)
        for name in ("id", "size")
    ]
    return Tile(*_tile_key(left), *ids_and_sizes, common_counts)


def _build_pair_table(
    id_1: np.ndarray,
    id_2: np.ndarray,
    common_counts: np.ndarray,
    similarity: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "id_1": id_1,
            "id_2": id_2,
            "common_count": common_counts,
            "jaccard": similarity.astype(float),
        }
    )


def _similarity_sort_keys(*tie_breakers: str) -> list[tuple[str, str]]:
    return [
        ("jaccard", "descending"),
        ("common_count", "descending"),
        *((name, "ascending") for name in tie_breakers),
    ]
