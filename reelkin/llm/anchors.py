"""Exact Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string has a *home* anchor at
most one bit away. Each string is replicated to every anchor within distance 1 + t, so any string within distance t of
it is compared with it at that string's home anchor.

Over all 64 bits, this would take over 100,000 replicas per fingerprint. The bits are therefore split into segments,
each with its own code, and the thresholds t are allocated so every matching pair is within at least one's threshold.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import positions_in_runs, run_starts
from reelkin.llm.kernels.batches import chunk_slices, rebatch_by_key
from reelkin.operators.skew import skew_join
from reelkin.settings import Limits
from reelkin.sources.scratch import materialize

BITS = 64
COVERING_RADIUS = 1

# Approximate cost of shuffling one fingerprint replica, measured in comparisons.
_COPY_COST = 100
_PAIRS_PER_CHUNK = 500_000
_TALLIES_PER_BLOCK = 32


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits at ``shift``. Uses the longest Hamming code that fits; extra bits are unconstrained."""

    shift: int
    width: int
    threshold: int

    @property
    def parity_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def n_anchors(self) -> int:
        return 2 ** (self.width - self.parity_bits)

    @property
    def n_copies(self) -> float:
        """Replication factor: the mean number of anchors per fingerprint."""
        weights = range(COVERING_RADIUS + self.threshold + 1)
        return (
            sum(math.comb(self.width, weight) for weight in weights)
            / 2**self.parity_bits
        )

    def _syndrome_of_bit(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.parity_bits else 0

    def flips(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks mapping a value to each anchor in range, with the home anchor's first."""
        masks: list[list[int]] = [[] for _ in range(2**self.parity_bits)]
        for weight in range(COVERING_RADIUS + self.threshold + 1):
            for bits in itertools.combinations(range(self.width), weight):
                masks[reduce(xor, map(self._syndrome_of_bit, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def _syndrome(self, value: Column) -> Column:
        syndrome = F.lit(0)
        for parity_bit in range(self.parity_bits):
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self._syndrome_of_bit(bit) >> parity_bit & 1
            )
            syndrome += F.bit_count(value.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
        return syndrome

    def copies(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each ``fingerprint`` to every ``anchor`` in range, flagging its home anchor with ``is_home``."""
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", BITS - self.shift - self.width),
            BITS - self.width,
        )
        flips = F.expr(
            f"array({', '.join(_sql_array(masks) for masks in self.flips())})"
        )
        exploded = fingerprints.select(
            "fingerprint",
            F.posexplode(flips[self._syndrome(value)]).alias("place", "flip"),
        )
        anchor = F.xxhash64(F.lit(self.shift), value.bitwiseXOR(F.col("flip")))
        return exploded.select(
            "fingerprint",
            anchor.alias("anchor"),
            (F.col("place") == 0).alias("is_home"),
        )


def _sql_array(numbers: list[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"


def split_into_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Split the bits so that any pair within ``max_distance`` is within the threshold of at least one segment."""
    bounds = [-(-BITS * index // n_segments) for index in range(n_segments + 1)]
    thresholds = [(max_distance - index) // n_segments for index in range(n_segments)]
    return [
        Segment(low, high - low, t)
        for low, high, t in zip(bounds, bounds[1:], thresholds)
        if t >= 0
    ]


def choose_segments(max_distance: int, n_fingerprints: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost. All segmentations find the same matches.

    Fewer, wider segments need more replicas but produce fewer false-positive candidates.
    """

    def cost(segments: list[Segment]) -> float:
        return sum(
            segment.n_copies * (_COPY_COST + n_fingerprints / segment.n_anchors)
            for segment in segments
        )

    return min(
        (
            split_into_segments(max_distance, n)
            for n in range(2, max(2, max_distance // 2 + 1) + 1)
        ),
        key=cost,
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, segments: list[Segment] | None = None
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and distinct. Each task emits only a spanning forest of its matches, which
    avoids emitting every pair in a near-duplicate cluster.
    """
    segments = segments or choose_segments(max_distance, fingerprints.count())
    block_size = Limits.of(fingerprints.sparkSession).sets_per_block

    def replicate(df: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, (segment.copies(df) for segment in segments))

    # To handle skew, hash a hot anchor's rows into blocks and process each pair of blocks as a separate cell. Anchor
    # sizes are estimated from a sample, which affects only the partitioning, not correctness.
    step = math.ceil(block_size / _TALLIES_PER_BLOCK)
    sample_counts = (
        replicate(fingerprints.filter(F.xxhash64("fingerprint") % step == 0))
        .groupBy("anchor")
        .count()
    )
    blocks = sample_counts.select(
        "anchor", F.ceil(F.col("count") * step / block_size).alias("n_blocks")
    )
    replicas = skew_join(
        replicate(fingerprints),
        materialize(blocks.filter(F.col("n_blocks") > 1)),
        "anchor",
        "left",
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.pmod(F.hash("fingerprint"), n_blocks)
    other = F.col("other_block")
    cell_rows = replicas.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        F.xxhash64("anchor", F.least(block, other), F.greatest(block, other)).alias(
            "cell"
        ),
        "fingerprint",
        "is_home",
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, cell_sizes in rebatch_by_key(batches, "cell"):
            is_home = batch["is_home"].to_numpy(zero_copy_only=False)
            yield _build_spanning_forest(
                batch["fingerprint"].to_numpy(), is_home, cell_sizes, max_distance
            )

    partitioned = cell_rows.repartition("cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(
        find_partition_edges, "node bigint, other bigint"
    ).distinct()


def _build_spanning_forest(
    fingerprints: np.ndarray, is_home: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare each ``is_home`` row with all rows in its cell, then link each node to its component's smallest node."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    home_rows = np.flatnonzero(is_home)
    cell_starts = np.repeat(run_starts(sizes), sizes)[home_rows]
    n_candidates = np.repeat(sizes, sizes)[home_rows]
    for chunk in chunk_slices(n_candidates, _PAIRS_PER_CHUNK):
        left = np.repeat(home_rows[chunk], n_candidates[chunk])
        right = np.repeat(cell_starts[chunk], n_candidates[chunk]) + positions_in_runs(
            n_candidates[chunk]
        )
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        _union_trees(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the trees of each pair in place, compressing paths so every node points to its tree's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
