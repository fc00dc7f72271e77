"""Test set compression, shuffle volume and chunked decompression in tiled comparisons."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa

from reelkin.functions.arrays import compress_sets, decompress_sets
from reelkin.operators.similarity import tiles
from reelkin.settings import Limits
from reelkin.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    find_overlapping_pairs,
    capture_stage_metrics,
)


def test_compression_round_trip_preserves_all_ids():
    sets = [[], [7], [2**63 - 1, -(2**63), 0], list(range(5000, -5000, -3))]
    assert decompress_sets(compress_sets(pa.array(sets))).to_pylist() == list(
        map(sorted, sets)
    )


def test_sets_are_replicated_per_block_group_not_per_block(spark, monkeypatch):
    limits = replace(Limits.of(spark), sets_per_block=5, cores=1)
    monkeypatch.setattr(Limits, "of", lambda _: limits)
    sets = {user: set(range(user, user + 20 + user % 15)) for user in range(200)}
    rows = [(user, len(movies), list(movies)) for user, movies in sets.items()]
    blocks = tiles.SizeSortedBlocks(
        create_local_df(spark, rows, "id bigint, size int, elements array<bigint>"), 0.7
    )
    with capture_stage_metrics(spark) as stages:
        assert_same_rows(
            blocks.compare(tiles.make_threshold_reducer(0.7)),
            [p for p in find_overlapping_pairs(sets) if p[3] >= 0.7],
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 4 * len(sets)


def test_large_sets_are_decompressed_in_chunks(monkeypatch):
    monkeypatch.setattr(tiles, "_ELEMENTS_AT_ONCE", 30_000)
    sets = {user: set(range(user, 9000 + 2 * user)) for user in range(11)}
    elements = compress_sets(pa.array(map(list, sets.values())))
    key_columns = dict.fromkeys(
        ["bucket", "left_block", "right_block"], [0] * len(sets)
    )
    block_group = pa.table(
        {
            **key_columns,
            "id": list(sets),
            "size": list(map(len, sets.values())),
            "elements": elements,
        }
    )
    generated_tiles = list(
        tiles._generate_tiles_by_size(block_group, block_group, 0, 1024)
    )
    assert (
        max(
            sizes.sum()
            for tile in generated_tiles
            for sizes in (tile.left_sizes, tile.right_sizes)
        )
        < 40_000
    )
    assert_same_rows(
        pa.concat_tables(
            map(tiles.make_threshold_reducer(0).rows, generated_tiles)
        ).to_pylist(),
        find_overlapping_pairs(sets),
    )
