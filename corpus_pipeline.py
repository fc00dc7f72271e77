"""From raw documents to training batches: filter, deduplicate, decontaminate, mask and pack.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, including any extra columns. Null text
is treated as empty, and empty input produces empty output. See the operators in ``reelkin.llm`` for how null IDs and
duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.documents import is_held_out, read_corpus_table
from reelkin.llm.packing import BucketPacker
from reelkin.llm.pii.crf import ShapeTagger
from reelkin.llm.pii.examples import generate_synthetic_examples
from reelkin.llm.pii.redaction import redact
from reelkin.llm.quality_ranking import rank_by_labels
from reelkin.llm.simhash import NearDuplicates
from reelkin.llm.tokenizer import load_tokenizer
from reelkin.sources.scratch import materialize_with_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with the quality classifier. Keep all rows if their labels do not distinguish good from bad."""
    ranking, reject_fraction = rank_by_labels(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return ranking.accepted(reject_fraction)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and remove duplicate rows."""
    return NearDuplicates(docs).deduplicated()


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that quote a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping all documents. Recompute ``n_chars`` if the column is present."""
    masked_df = redact(docs, ShapeTagger.fit(generate_synthetic_examples(spark)))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into token ID sequences and assign each sequence a position in a batch."""
    return BucketPacker(load_tokenizer()).pack(docs, with_tokens=True)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("pii", mask_pii),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet and retained until the next stage's output has been written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), arguments.tables
    ).write.parquet(arguments.output)
