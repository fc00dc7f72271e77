"""Half of an ALS iteration as one Spark stage: solve the user factors with the movie factors fixed, or vice versa.

A *cell* is one (user, movie) entry with a ``target``, a ``weight`` and the ``n_ratings`` it aggregates. Each side's
cells are grouped once into least-squares *problems*, one row per id, and hash-partitioned into blocks. Several
``trial`` models can share a stage. Like a join, a half step has two strategies. Fixed factors that are small enough
are broadcast to the materialized problems, so cells are not reshuffled. Larger ones are shuffled to the blocks that
read them and cogrouped with their problems.

An id with too many cells for one row is split into parts by hashing the other side's id, with the same hash for all
ids. Their blocks form a grid, each pairing a group of users with a group of movies, so a shuffled vector is reused by
many parts. Each part returns its normal equations, which are tree-aggregated before the id is solved. No task holds
all cells of a hot id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.arrays import from_matrix, pack, run_starts, to_matrix, unpack
from reelkin.operators.als.parcels import apply_per_block
from reelkin.operators.als.ridge import normal_equations, solve_ridges
from reelkin.operators.skew import skew_join
from reelkin.settings import MAX_TASKS, Limits
from reelkin.sources.scratch import materialize

OTHER_KIND = {"user": "movie", "movie": "user"}

_ID_SCHEMA = "id bigint, n_ratings bigint, readers array<int>, part bigint"
_PASSTHROUGH_COLUMNS = ["trial", "id", "n_ratings", "readers", "part"]

# Every iteration reads all cells, and Spark transfers one binary value much faster than an array of structs.
_CELL_DTYPE = np.dtype(
    [("other", np.int64), ("weight", np.float32), ("target", np.float32)]
)

# Cells are shuffled to their block in compressed batches, where part -1 marks an id that is not split.
_ASSIGNED_CELL_DTYPE = np.dtype(
    [
        ("id", np.int64),
        ("part", np.int64),
        ("n_ratings", np.int64),
        ("reader", np.int32),
        *_CELL_DTYPE.descr,
    ]
)

# Below this many cells per block, task startup takes longer than solving.
_MIN_BLOCK_CELLS = 20_000

# An id is split once it exceeds this fraction of a block. Smaller parts let more of them share a block's vectors,
# but each part returns rank squared values.
_SPLIT_THRESHOLD_FRACTION = 1 / 10
_PART_SIZE_FRACTION = 1 / 128
_PARTS_PER_SUM = 64

# A query plan may hold several hash tables at the broadcast size limit at once, but a half step holds only its vectors.
_BROADCASTS_PER_STEP = 5


def vectors_fit_broadcast(spark: SparkSession, n_vectors: int, rank: int) -> bool:
    return (
        vector_bytes(n_vectors, rank)
        <= _BROADCASTS_PER_STEP * Limits.of(spark).broadcast_bytes
    )


def vector_bytes(n_vectors: int, rank: int) -> int:
    return n_vectors * (8 + 4 * rank)


class _FixedFactors(NamedTuple):
    """One trial's fixed factors, with one row of ``matrix`` for each of the ``ids``.

    In its eigenbasis (``axes``), a background matrix reduces to an extra penalty per coordinate, given by its
    eigenvalues (``spread``). If there is one, the factors are rotated into that basis and the solutions rotated back.
    """

    ids: pd.Index
    matrix: np.ndarray
    spread: np.ndarray | int = 0
    axes: np.ndarray | None = None

    @classmethod
    def of(
        cls, ids: np.ndarray, matrix: np.ndarray, background: np.ndarray | None
    ) -> _FixedFactors:
        if background is None:
            return cls(pd.Index(ids), matrix)
        eigenvalues, eigenvectors = np.linalg.eigh(background)
        return cls(
            pd.Index(ids), matrix @ eigenvectors, eigenvalues.clip(0), eigenvectors
        )


class _BlockGrid(NamedTuple):
    """Grid of blocks for ids with the same number of parts. The part determines the row, and the id the column."""

    first_block: int
    rows: int
    columns: int


@dataclass(frozen=True)
class BlockLayout:
    """Block partitioning of the cells for one ``kind``, user or movie. An id at ``level`` k has 2^k parts in grid k."""

    kind: str
    n_blocks: int
    n_cut_ids: int
    cut_ids: DataFrame
    grids: Sequence[_BlockGrid]
    n_ids: int
    by_broadcast: bool

    @classmethod
    def plan(
        cls, cells: DataFrame, kind: str, n_trials: int = 1, by_broadcast: bool = False
    ) -> BlockLayout:
        """Choose the fewest blocks that bound block size and keep the cores busy, since most vectors go to every block.

        With ``by_broadcast``, small parts save nothing, so only ids larger than a block are split. Extra blocks are
        then free too, so the count is rounded up to a multiple of the core count to avoid idle cores in the last wave.
        """
        limits = Limits.of(cells.sparkSession)
        count = F.col("count")
        block_size = math.ceil(limits.rows_per_task / 2)
        split_frac, part_frac = (
            (1, 1) if by_broadcast else (_SPLIT_THRESHOLD_FRACTION, _PART_SIZE_FRACTION)
        )
        level = F.when(
            count > block_size * split_frac,
            F.ceil(F.log2(count / math.ceil(block_size * part_frac))),
        )
        sizes = (
            cells.groupBy(f"{kind}_id")
            .count()
            .withColumn("level", F.zeroifnull(level).cast("int"))
        )
        totals = (
            sizes.groupBy("level")
            .agg(F.sum(count).alias("n_cells"), F.count("*").alias("n_ids"))
            .collect()
        )
        n_cells = {row.level: row.n_cells for row in totals}

        parallelism = min(limits.cores / n_trials, n_cells.get(0, 0) / _MIN_BLOCK_CELLS)
        n_blocks = math.ceil(max(2, parallelism, n_cells.get(0, 0) / block_size))
        if by_broadcast and n_blocks > limits.cores:
            n_blocks += -n_blocks % limits.cores
        grids = [_BlockGrid(0, 1, n_blocks)]
        for depth in range(1, max(n_cells, default=0) + 1):
            required_blocks = math.ceil(n_cells.get(depth, 0) / block_size)
            n_rows = 2 ** min(depth, max(required_blocks - 1, 0).bit_length())
            grids.append(
                _BlockGrid(n_blocks, n_rows, math.ceil(required_blocks / n_rows))
            )
            n_blocks += n_rows * grids[-1].columns
        n_split_ids = sum(row.n_ids for row in totals if row.level)
        split_ids = sizes.where(F.col("level") > 0).drop("count")
        return cls(
            kind,
            n_blocks,
            n_split_ids,
            split_ids,
            grids,
            sum(row.n_ids for row in totals),
            by_broadcast,
        )

    @property
    def max_parts(self) -> int:
        return 2 ** (len(self.grids) - 1)

    def place(self, cells: DataFrame) -> DataFrame:
        """Add ``<kind>_block`` and ``<kind>_part`` to the cells. The part is null for an id that is not split."""
        key, other_key, level = (
            f"{self.kind}_id",
            f"{OTHER_KIND[self.kind]}_id",
            F.lit(0),
        )
        if self.n_cut_ids:
            cells, level = skew_join(
                cells, self.cut_ids, key, "left", table_rows=self.n_cut_ids
            ), F.zeroifnull("level")
        first_block, n_rows, n_columns = (
            F.lit(list(values))[level] for values in zip(*self.grids)
        )
        part = F.pmod(F.xxhash64(other_key), F.pow(2, level).cast("bigint"))
        block = (
            first_block + part % n_rows * n_columns + F.pmod(F.xxhash64(key), n_columns)
        ).cast("int")
        assignments = {
            f"{self.kind}_part": F.when(level > 0, part),
            f"{self.kind}_block": block,
        }
        return cells.withColumns(assignments).drop("level")

    def problems(self, assigned_cells: DataFrame) -> DataFrame:
        """Group assigned cells by id and part. ``readers`` lists the other side's blocks that need the id's vector."""
        kind, other = self.kind, OTHER_KIND[self.kind]
        renames = {f"{kind}_block": "block", f"{kind}_id": "id", f"{kind}_part": "part"}
        cells = assigned_cells.withColumnsRenamed(
            {**renames, f"{other}_id": "other", f"{other}_block": "reader"}
        )
        schema = f"block int, {_ID_SCHEMA}, cells binary"
        return apply_per_block(
            cells.fillna({"part": -1}),
            self.n_blocks,
            _ASSIGNED_CELL_DTYPE,
            ["id"],
            _build_block,
            schema,
        )


class HalfStep:
    """Solves one side's least-squares problems for several trials, each time the other side's factors are updated."""

    def __init__(
        self, layout: BlockLayout, problems: DataFrame, regs: Sequence[float]
    ) -> None:
        self._layout = layout
        self._problems = problems
        self._regs = regs
        self._shared: Broadcast | None = None

    def close(self) -> None:
        """Destroy the broadcast variable from the last ``solve``, if any."""
        if self._shared is not None:
            self._shared.destroy()
            self._shared = None

    def solve(
        self,
        fixed: DataFrame,
        backgrounds: Sequence[np.ndarray] | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Solve for the ``factors`` of each ``trial`` and ``id``, given the other side's factors and ``readers``.

        In trial t, a vector x with n ratings adds ``regs[t] * n * |x|^2 + x' backgrounds[t] x`` to the loss.
        With ``packed``, the factors may be returned as raw bytes, which Spark transfers faster but SQL cannot read.
        Materialize the result if it is needed after the next ``solve`` or ``close``.
        """
        regs, backgrounds = self._regs, backgrounds or [None] * len(self._regs)

        def solve_split_id(parts: pa.Table) -> pa.Table:
            trial = parts["trial"][0].as_py()
            return _solve_equations(
                _sum_parts(parts), regs[trial], backgrounds[trial], packed
            )

        schema = (
            f"trial int, {_ID_SCHEMA}, factors {'binary' if packed else 'array<float>'}"
        )
        strategy = self._by_broadcast if self._layout.by_broadcast else self._by_shuffle
        solved = strategy(fixed, backgrounds, packed, f"{schema}, equations binary")
        if not self._layout.n_cut_ids:
            return solved.drop("part", "equations")

        solved = materialize(solved)
        parts, n_parts = (
            solved.where(F.col("part").isNotNull()).drop("factors"),
            self._layout.max_parts,
        )
        while n_parts > _PARTS_PER_SUM:
            n_parts //= _PARTS_PER_SUM
            grouped_parts = parts.withColumn("part", F.col("part") % n_parts).groupBy(
                "trial", "id", "part"
            )
            parts = grouped_parts.applyInArrow(_sum_parts, parts.schema)
        unsplit = solved.where(F.col("part").isNull()).drop("equations")
        return unsplit.union(
            parts.groupBy("trial", "id").applyInArrow(solve_split_id, schema)
        ).drop("part")

    def _by_broadcast(
        self,
        fixed: DataFrame,
        backgrounds: Sequence[np.ndarray | None],
        packed: bool,
        schema: str,
    ) -> DataFrame:
        spark = self._problems.sparkSession
        regs = self._regs
        matrices = _matrices_by_trial(fixed.select("trial", "id", "factors").toArrow())
        self.close()
        broadcast = self._shared = spark.sparkContext.broadcast(matrices)

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fixed_by_trial = {
                t: _FixedFactors.of(*vectors, backgrounds[t])
                for t, vectors in broadcast.value.items()
            }
            for batch in batches:
                for trial, fixed_factors in fixed_by_trial.items():
                    problems = pa.table(batch).append_column(
                        "trial", [np.full(len(batch), trial, np.int32)]
                    )
                    yield from _solve_block(
                        problems, fixed_factors, regs[trial], packed
                    ).to_batches()

        return self._problems.mapInArrow(solve_batches, schema)

    def _by_shuffle(
        self,
        fixed: DataFrame,
        backgrounds: Sequence[np.ndarray | None],
        packed: bool,
        schema: str,
    ) -> DataFrame:
        regs = self._regs
        slot_offset = F.col("trial") * self._layout.n_blocks
        n_tasks = min(len(regs) * self._layout.n_blocks, MAX_TASKS)

        def solve_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
            trial = block["trial"][0].as_py()
            factors = _FixedFactors.of(
                vectors["other"].to_numpy(),
                to_matrix(vectors["factors"]),
                backgrounds[trial],
            )
            return _solve_block(block, factors, regs[trial], packed)

        problems = self._problems.withColumn(
            "trial", F.explode(F.sequence(F.lit(0), F.lit(len(regs) - 1)))
        )
        problems = problems.withColumn(
            "slot", slot_offset + F.col("block")
        ).repartitionById(n_tasks, "slot")
        routed = fixed.withColumn("reader", F.explode("readers")).select(
            (slot_offset + F.col("reader")).alias("destination"),
            F.col("id").alias("other"),
            "factors",
        )
        groups = problems.groupBy("slot").cogroup(
            routed.repartitionById(n_tasks, "destination").groupBy("destination")
        )
        return groups.applyInArrow(solve_block, schema)


def _matrices_by_trial(vectors: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    matrices = {}
    for trial in pc.unique(vectors["trial"]).to_pylist():
        trial_vectors = vectors.filter(pc.equal(vectors["trial"], trial))
        matrices[trial] = trial_vectors["id"].to_numpy(), to_matrix(
            trial_vectors["factors"]
        )
    return matrices


def merge_readers(parts: DataFrame, *keys: str) -> DataFrame:
    """Collect the distinct ``readers`` across an id's parts."""
    distinct_readers = parts.select(
        *keys, F.explode("readers").alias("reader")
    ).distinct()
    return distinct_readers.groupBy(*keys).agg(
        F.collect_list("reader").alias("readers")
    )


def _build_block(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(name, "ascending") for name in ("id", "part", "other")])
    groups = cells.group_by(["id", "part"], use_threads=False).aggregate(
        [("n_ratings", "sum"), ("reader", "distinct"), ("other", "count")]
    )
    groups = groups.sort_by([("id", "ascending"), ("part", "ascending")])
    records = np.rec.fromarrays(
        [cells[name].to_numpy() for name in _CELL_DTYPE.names], _CELL_DTYPE
    )
    return pa.table(
        {
            "block": pa.repeat(cells["block"][0], len(groups)),
            "id": groups["id"],
            "n_ratings": groups["n_ratings_sum"],
            "readers": groups["reader_distinct"],
            "part": pc.if_else(pc.less(groups["part"], 0), None, groups["part"]),
            "cells": pack(records, groups["other_count"].to_numpy()),
        }
    )


def _solve_block(
    problems: pa.Table, fixed: _FixedFactors, reg: float, packed: bool
) -> pa.Table:
    is_split = problems["part"].is_valid().to_numpy()
    unsplit = problems.filter(~is_split)
    parts = problems.filter(is_split)

    def decode(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        cells, lengths = unpack(rows["cells"], _CELL_DTYPE)
        return (
            lengths,
            fixed.ids.get_indexer(cells["other"]),
            cells["weight"],
            cells["target"],
        )

    factors = solve_ridges(
        fixed.matrix,
        *decode(unsplit),
        reg * unsplit["n_ratings"].to_numpy()[:, None] + fixed.spread,
    )
    lengths, indices, weights, targets = decode(parts)
    sums = [
        normal_equations(
            fixed.matrix, indices[start:end], weights[start:end], targets[start:end]
        )
        for start, end in zip(run_starts(lengths), np.cumsum(lengths))
    ]
    if fixed.axes is not None:
        factors = factors @ fixed.axes.T
        sums = [
            fixed.axes @ np.column_stack([part[:, :-1] @ fixed.axes.T, part[:, -1]])
            for part in sums
        ]
    equations = [part.tobytes() for part in sums]
    unsolved = parts.select(_PASSTHROUGH_COLUMNS).append_column(
        "equations", pa.array(equations, pa.binary())
    )
    return pa.concat_tables(
        [_with_factors(unsplit, factors, packed), unsolved], promote_options="default"
    )


def _with_factors(rows: pa.Table, factors: np.ndarray, packed: bool) -> pa.Table:
    return rows.select(_PASSTHROUGH_COLUMNS).append_column(
        "factors", from_matrix(factors.astype(np.float32), packed)
    )


def _sum_parts(parts: pa.Table) -> pa.Table:
    """Aggregate several parts of an id into one row."""
    equations = (
        unpack(parts["equations"], np.float64)[0].reshape(len(parts), -1).sum(axis=0)
    )
    aggregates = {
        "n_ratings": [pc.sum(parts["n_ratings"]).as_py()],
        "readers": [pc.unique(pc.list_flatten(parts["readers"])).to_numpy()],
        "equations": [equations.tobytes()],
    }
    return pa.table(
        {name: aggregates.get(name, parts[name][:1]) for name in parts.column_names},
        parts.schema,
    )


def _solve_equations(
    row: pa.Table, reg: float, background: np.ndarray | None, packed: bool
) -> pa.Table:
    sums = unpack(row["equations"], np.float64)[0]
    rank = math.isqrt(len(sums))
    equations = sums.reshape(rank, rank + 1)
    penalty = reg * row["n_ratings"][0].as_py() * np.eye(rank) + (
        0 if background is None else background
    )
    return _with_factors(
        row,
        np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])[None],
        packed,
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each ``factors`` vector's outer product with itself."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            matrix = to_matrix(batch["factors"]).astype(float)
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("factors").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    entries = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(rank * rank)
    gram[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    return gram.reshape(rank, rank)
