"""Tests for SimHash fingerprints and anchor-based near-duplicate search, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelkin.llm import queries
from reelkin.llm.anchors import (
    Segment,
    choose_segments,
    split_into_segments,
    find_spanning_edges,
)
from reelkin.llm.simhash import NearDuplicates
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    lower,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, session_settings


def reference_fingerprint(text):
    words = split_words(lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_near_duplicates(fingerprints, max_distance=4):
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, pairs)


def expected_groups(rows):
    """Return (id, fingerprint, minimum id in group, group size) for each (id, text) row."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    group_by_fingerprint = group_near_duplicates({value for _, value in fingerprints})
    expected = []
    for doc_id, fingerprint in fingerprints:
        ids = [
            member_id
            for member_id, value in fingerprints
            if value in group_by_fingerprint[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min(
                    (member_id for member_id in ids if member_id is not None),
                    default=None,
                ),
                len(ids),
            )
        )
    return expected


@pytest.mark.parametrize(("width", "threshold"), [(7, 1), (9, 2), (10, 0)])
def test_values_are_replicated_to_exactly_the_anchors_within_radius_plus_threshold(
    spark, width, threshold
):
    values = spark.range(2**width).selectExpr("shiftleft(id, 5) + 3 AS fingerprint")
    replicas = [
        (value >> 5, *rest)
        for value, *rest in Segment(5, width, threshold).copies(values).collect()
    ]
    home_anchors = {value: anchor for value, anchor, is_home in replicas if is_home}
    assert len(home_anchors) == sum(is_home for _, _, is_home in replicas) == 2**width
    # An anchor is the center of its Hamming ball: the only value within distance 1 of all the others.
    balls = {
        anchor: [value for value in home_anchors if home_anchors[value] == anchor]
        for anchor in set(home_anchors.values())
    }
    centers = {
        anchor: a
        for anchor, ball in balls.items()
        for a in ball
        if all((a ^ b).bit_count() <= 1 for b in ball)
    }
    expected = {
        (a, anchor)
        for a in home_anchors
        for anchor, b in centers.items()
        if (a ^ b).bit_count() <= 1 + threshold
    }
    assert {replica[:2] for replica in replicas} == expected


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**11])
@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_segments_cover_all_pairs_within_max_distance(max_distance, n_fingerprints):
    segments = choose_segments(max_distance, n_fingerprints)
    bits = [
        bit
        for segment in segments
        for bit in range(segment.shift, segment.shift + segment.width)
    ]
    assert (
        len(bits) == len(set(bits))
        and sum(segment.threshold + 1 for segment in segments) > max_distance
    )


@pytest.mark.parametrize(("n_segments", "block_size"), [(3, 1024), (3, 16), (2, 1024)])
def test_spanning_edges_preserve_connected_components(spark, n_segments, block_size):
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    random_values = [rng.getrandbits(64) for _ in range(500)]
    dense_cluster = [
        flip_random_bits(random_values[0], rng.randint(1, 4)) for _ in range(500)
    ]
    values = (
        random_values
        + dense_cluster
        + [
            flip_random_bits(value, 4 + index % 2)
            for index, value in enumerate(random_values)
        ]
    )
    fingerprints = {value - 2**63 for value in values}
    with session_settings(spark, {"spark.reelkin.setsPerBlock": block_size}):
        fingerprints_df = create_local_df(
            spark, zip(fingerprints), "fingerprint bigint"
        )
        edges = find_spanning_edges(
            fingerprints_df, 4, split_into_segments(4, n_segments)
        ).collect()
    assert reference_connected_components(fingerprints, edges) == group_near_duplicates(
        fingerprints
    ) and len(edges) < 2 * len(fingerprints)


def test_grouping_and_deduplication_handle_edge_cases_and_many_duplicates(spark):
    rng = random.Random(4)
    original = generate_text(rng, 1500)
    copies = (
        [original] * 10
        + [original.upper(), original.replace(" ", "\t ")]
        + [f"{original} {n}" for n in range(9)]
    )
    rows = (
        make_edge_case_rows()
        + [(100 + index, text, "en") for index, text in enumerate(copies)]
        + [(None, original, "en")]
    )
    docs = make_documents_with_conflicting_columns(spark, rows)
    expected = expected_groups(rows)
    duplicates = NearDuplicates(docs)
    assert_same_rows(
        [(row[0], row[1] % 2**64, *row[2:]) for row in duplicates.groups().collect()],
        expected,
    )
    assert expected[-1][2:] == (100, len(copies) + 1)

    canonical_rows = {
        row for row, (doc_id, _, min_id, _) in zip(rows, expected) if doc_id == min_id
    }
    deduplicated = duplicates.deduplicated()
    assert deduplicated.schema == docs.schema
    assert_same_rows(
        deduplicated.select("doc_id", "text", "lang"), list(canonical_rows)
    )


def test_empty_corpus_has_no_groups(spark):
    assert NearDuplicates(make_documents(spark, [])).groups().count() == 0


def test_near_duplicate_groups_query_matches_brute_force(spark, medium_folder):
    expected = expected_groups(
        [(row["doc_id"], row["text"]) for row in read_stored_rows(medium_folder)]
    )
    assert max(Counter(row[2] for row in expected).values()) > 1
    expected_hex = [
        (doc_id, f"{value:016x}", *group) for doc_id, value, *group in expected
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, medium_folder), expected_hex)
