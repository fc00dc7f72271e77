"""Tests for tokenizers, length histograms and packing, checked against tokenizer libraries and brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm import queries
from reelkin.llm.packing import BucketPacker, optimal_boundaries
from reelkin.llm.token_counts import LengthHistogram
from reelkin.llm.tokenizer import load_tokenizer
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, session_settings


def vocabulary(filename):
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that uses the same vocabulary via another library, without chunking texts."""
    reference_tokenizer = vocabulary("byte_bpe_50k.json")
    return lambda texts: reference_tokenizer.encode(
        pa.array([text or "" for text in texts], pa.string())
    ).to_pylist()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\t 'sa1.é😀", "  ", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_tokenizer_matches_reference_encoder(tokenizer, encode, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode(texts)


def test_encodes_very_long_character_runs(tokenizer):
    assert list(
        map(len, tokenizer.encode(pa.array([" " * 1_200_000, "a" * 1_200_000])))
    ) == [1_200_000, 300_000]


@pytest.mark.parametrize(
    ("name", "end_id"), [("piece_bpe_32k.model", 2), ("word_bpe_49k.json", 49407)]
)
def test_alternative_tokenizers_work_on_executors(spark, name, end_id):
    alt_tokenizer = vocabulary(name)
    texts = ["Some words, and ünusual ones", ""]
    actual = make_documents(spark, texts).select(alt_tokenizer.token_ids()).collect()
    assert [ids for (ids,) in actual] == alt_tokenizer.encode(
        pa.array(texts)
    ).to_pylist() and alt_tokenizer.end_id() == end_id


def test_histogram_computes_totals_quantiles_and_truncation_stats(
    spark, tokenizer, encode
):
    lengths = sorted(map(len, encode(row[1] for row in make_edge_case_rows())))
    histogram = LengthHistogram(
        make_documents_with_conflicting_columns(spark, make_edge_case_rows()), tokenizer
    )
    total = sum(lengths)

    def compute_truncation_stats(limit):
        return sum(length > limit for length in lengths), sum(
            min(length, limit) for length in lengths
        )

    expected = []
    for length, n_docs in Counter(lengths).items():
        n_truncated, retained_tokens = compute_truncation_stats(length)
        expected.append(
            (
                length,
                n_docs,
                n_truncated,
                1 - n_truncated / len(lengths),
                retained_tokens,
                total - retained_tokens,
                len(lengths),
                total,
            )
        )
    assert_same_rows(histogram.table(), expected)
    limits = [0, 1, 2, 100, lengths[-1] - 1, 10**7]
    probabilities = [0.0, 0.15, 0.5, 0.99, 1.0]
    assert_same_rows(
        histogram.truncated_totals(limits),
        [(limit, *compute_truncation_stats(limit)) for limit in limits],
    )
    quantiles = [
        (p, lengths[max(math.ceil(p * len(lengths)) - 1, 0)]) for p in probabilities
    ]
    assert_same_rows(histogram.quantiles(probabilities), quantiles)


def test_empty_corpus_yields_empty_histogram_and_no_batches(spark, tokenizer):
    histogram = LengthHistogram(make_documents(spark, []), tokenizer)
    assert (
        histogram.table().count() == 0
        and BucketPacker(tokenizer).pack(make_documents(spark, [])).count() == 0
    )
    assert_same_rows(histogram.quantiles([0.5]), [(0.5, None)])
    assert_same_rows(histogram.truncated_totals([8]), [(8, 0, 0)])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    actual = optimal_boundaries(lengths, counts, n_buckets)
    assert len(actual) <= n_buckets and count_padded_tokens(actual) == min(
        count_padded_tokens([*splits, lengths[-1]]) for splits in candidates
    )


def assert_valid_batches(sequences, token_budget):
    batches = defaultdict(list)
    boundaries = sorted({row.padded_length for row in sequences})
    for row in sequences:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= token_budget
        )
        assert (
            len(slots) == token_budget // length
            or (batch_id + 1, length) not in batches
        )


def test_packing_preserves_all_tokens(spark, tokenizer, encode):
    packed = (
        BucketPacker(tokenizer, 100, 4, 450)
        .pack(
            make_documents_with_conflicting_columns(spark, make_edge_case_rows()),
            with_tokens=True,
        )
        .collect()
    )
    encoded_with_eos = [
        [*ids, tokenizer.end_id()]
        for ids in encode(row[1] for row in make_edge_case_rows())
    ]
    expected = [
        (row[0], start, ids[start : start + 100])
        for row, ids in zip(make_edge_case_rows(), encoded_with_eos)
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(
        [(row.doc_id, row.first_token, row.token_ids) for row in packed], expected
    )
    assert all(row.n_tokens == len(row.token_ids) for row in packed)
    assert_valid_batches(packed, 450)


def test_batches_are_padded_and_independent_of_partitioning(spark, tokenizer, encode):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 20)) for _ in range(300)]
    packer = BucketPacker(tokenizer, 128, 3, 512)
    token_ids = encode(texts)
    batches = packer.batches(make_documents(spark, texts)).collect()
    for batch in batches:
        padded = [
            token_ids[doc_id]
            + [tokenizer.end_id()] * (batch.padded_length - len(token_ids[doc_id]))
            for doc_id in batch.doc_ids
        ]
        assert batch.token_ids == padded and batch.lengths == [
            len(token_ids[doc_id]) + 1 for doc_id in batch.doc_ids
        ]
    with session_settings(spark, {"spark.reelkin.rowsPerTask": 2}):
        assert_same_rows(
            packer.batches(make_documents(spark, texts).repartition(5)), batches
        )


def test_packing_distributes_duplicate_rows_across_partitions(spark, tokenizer):
    rng = random.Random(3)
    docs = make_documents(
        spark,
        [generate_text(rng, 10) for _ in range(200)]
        + [(7, "the same row again", "en")] * 3000,
    )
    packer = BucketPacker(tokenizer, 64, 3, 512)
    with session_settings(
        spark, {"spark.reelkin.rowsPerTask": 200, "spark.sql.adaptive.enabled": "false"}
    ):
        packed = (
            packer.pack(docs, with_tokens=True)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in packed).values()) < 1500
    assert_valid_batches(packed, 512)
    assert_same_rows([row[:-1] for row in packed], packer.pack(docs, with_tokens=True))


def test_histogram_and_packing_queries_cover_sample_corpus(spark, small_folder, encode):
    lengths = list(
        map(len, encode(row["text"] for row in read_stored_rows(small_folder)))
    )
    assert {
        row[0]: row[1]
        for row in queries.token_length_histogram(spark, small_folder).collect()
    } == Counter(lengths)
    packed = queries.packed_sequences(spark, small_folder).collect()
    assert sum(row.n_tokens for row in packed) == sum(lengths) + len(lengths)
    assert_valid_batches(packed, BucketPacker.token_budget)


def test_packed_sequences_preserve_all_sample_corpus_tokens(
    spark, small_folder, tokenizer, encode
):
    rows = read_stored_rows(small_folder)
    tokens_by_doc = defaultdict(list)
    for sequence in (
        queries.packed_sequences(spark, small_folder).orderBy("first_token").collect()
    ):
        tokens_by_doc[sequence.doc_id] += sequence.token_ids
    encoded = encode(row["text"] for row in rows)
    assert tokens_by_doc == {
        row["doc_id"]: [*ids, tokenizer.end_id()] for row, ids in zip(rows, encoded)
    }
