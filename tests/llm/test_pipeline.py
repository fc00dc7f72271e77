"""End-to-end tests for the corpus pipeline. The low-quality text and PII are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelkin.llm.tokenizer import load_tokenizer
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

CLEAN_TEXTS = [generate_text(random.Random(seed), 200 + 5 * seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [text.upper().replace(" ", "!! ") for text in CLEAN_TEXTS[:20]]
BENCHMARK_ITEM = generate_text(random.Random(-1000), 30)
INJECTED_TEXTS = [
    CLEAN_TEXTS[3],
    CLEAN_TEXTS[59] + " the",
    f"{generate_text(random.Random(100), 300)} {BENCHMARK_ITEM}",
    f"{generate_text(random.Random(101), 300)} ann@example.org th",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)))
        for doc_id in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]
    docs = make_documents(
        spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + INJECTED_TEXTS
    ).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{path}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_batches_contain_clean_deduplicated_and_redacted_documents(spark, folder):
    tokenizer, tokens_by_doc = load_tokenizer(), {}
    for row in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.token_ids)
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        83: INJECTED_TEXTS[-1].replace("ann@example.org", "[EMAIL]")
    }
    encoded = tokenizer.encode(pa.array(expected_texts.values())).to_pylist()
    assert tokens_by_doc == {
        doc_id: [*ids, tokenizer.end_id()]
        for doc_id, ids in zip(expected_texts, encoded)
    }


@pytest.mark.parametrize(
    "rows",
    [
        [],
        CLEAN_TEXTS + LOW_QUALITY_TEXTS + make_edge_case_rows()[-8:] + [(90, "", None)],
    ],
    ids=["empty", "odd"],
)
def test_stages_before_packing_preserve_schema(spark, folder, rows):
    docs = materialize(
        make_documents_with_conflicting_columns(spark, rows).withColumn(
            "n_chars", F.lit(None).cast("bigint")
        )
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.schema == input_docs.schema
    assert all(
        row.n_chars == (row.text and len(row.text))
        for row in docs.filter("text <> ''").collect()
    )
    assert (
        packing_stage(spark, docs, folder).filter("first_token = 0").count()
        == docs.count()
        >= min(len(rows), len(CLEAN_TEXTS))
    )
