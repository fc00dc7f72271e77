"""Generate candidate pairs from sketches and compute their similarity, without replicating sets per key or pair."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import decompress_sets, to_matrix
from reelkin.operators.similarity import tiles
from reelkin.operators.similarity.signatures import BandingScheme
from reelkin.operators.skew import disable_broadcast
from reelkin.settings import MAX_TASKS, Limits
from reelkin.sources.scratch import materialize

# A pair and its two sets take as much memory as many ordinary rows.
_PAIR_WEIGHT = 50
_PAIR_BATCH_SIZE = 100


def find_bucket_candidates(
    members: DataFrame,
    assignment: tiles.BlockAssignment,
    n_tiles: int,
    bands: BandingScheme,
    threshold: float,
) -> DataFrame:
    """Return the pairs ``id_1 < id_2`` per ``bucket`` that may reach ``threshold`` based on ``sketch`` and ``size``."""

    def find_candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        hamming_distances = np.zeros((len(left), len(right)), np.int16)
        for words in zip(
            *(to_matrix(side["elements"]).view(np.uint64).T for side in (left, right))
        ):
            hamming_distances += np.bitwise_count(np.bitwise_xor.outer(*words))
        is_candidate = hamming_distances <= bands.max_differing_bits
        rows, cols = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        ids, sizes = (
            np.sort([left[name].to_numpy()[rows], right[name].to_numpy()[cols]], axis=0)
            for name in ("id", "size")
        )
        return pa.table(
            list(ids[:, sizes[0] / sizes[1] >= threshold]), names=["id_1", "id_2"]
        )

    sketches = members.withColumnRenamed("sketch", "elements")
    return tiles.apply_per_tile(
        sketches, assignment, n_tiles, find_candidates, "id_1 bigint, id_2 bigint"
    )


def compute_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common_count`` and ``jaccard``. Pairs are grid-partitioned so that many can reuse each shuffled set."""
    pairs = materialize(pairs)
    limits = Limits.of(sets.sparkSession)
    grid_size = math.ceil(math.sqrt(limits.tasks_for(_PAIR_WEIGHT * pairs.count())))
    row, column = (
        F.pmod(F.xxhash64(name), F.lit(grid_size)) for name in ("id_1", "id_2")
    )
    tile = (row * grid_size + column).cast("int")
    n_tasks = min(grid_size * grid_size, MAX_TASKS)
    tile_set_ids = pairs.select(
        tile.alias("destination"), F.explode(F.array("id_1", "id_2")).alias("id")
    ).distinct()
    tile_sets = tile_set_ids.join(
        disable_broadcast(tiles.compress_elements(sets.select("id", "elements"))), "id"
    )
    pairs_by_tile = (
        pairs.withColumn("tile", tile).repartitionById(n_tasks, "tile").groupBy("tile")
    )
    grouped = pairs_by_tile.cogroup(
        tile_sets.repartitionById(n_tasks, "destination").groupBy("destination")
    )
    return grouped.applyInArrow(
        _compute_tile_jaccard,
        "id_1 bigint, id_2 bigint, common_count bigint, jaccard double",
    )


def _compute_tile_jaccard(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    index = pd.Index(sets["id"].to_numpy())
    elements = sets["elements"].combine_chunks()
    overlaps = []
    unions = []
    for batch in pairs.to_batches(_PAIR_BATCH_SIZE):
        sides = (
            decompress_sets(elements.take(index.get_indexer(batch[name].to_numpy())))
            for name in ("id_1", "id_2")
        )
        for left, right in zip(*sides):
            merged = np.sort(
                np.concatenate([left.values.to_numpy(), right.values.to_numpy()]),
                stable=True,
            )
            overlaps.append(np.count_nonzero(merged[1:] == merged[:-1]))
            unions.append(len(merged) - overlaps[-1])
    return pa.table(
        {
            "id_1": pairs["id_1"],
            "id_2": pairs["id_2"],
            "common_count": overlaps,
            "jaccard": np.divide(overlaps, unions),
        }
    )
