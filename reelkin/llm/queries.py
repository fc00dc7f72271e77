"""Report queries that run each corpus operator on the tables in a folder, with reference DuckDB SQL where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.decontamination import detect_contamination
from reelkin.llm.documents import is_held_out, read_corpus_table
from reelkin.llm.language_id import LanguageIdentifier
from reelkin.llm.language_model import HiddenMarkovModel
from reelkin.llm.packing import BucketPacker
from reelkin.llm.pii.crf import ShapeTagger
from reelkin.llm.pii.examples import generate_synthetic_examples
from reelkin.llm.pii.patterns import PII_KINDS
from reelkin.llm.pii.redaction import detect_pii
from reelkin.llm.quality_ranking import rank_by_labels
from reelkin.llm.quality_rules import QualityRules, build_language_profiles
from reelkin.llm.repeats import remove_repeats
from reelkin.llm.simhash import NearDuplicates
from reelkin.llm.token_counts import LengthHistogram
from reelkin.llm.tokenizer import load_tokenizer


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return document counts by token length and the number of tokens retained at each context limit."""
    return LengthHistogram(read_corpus_table(spark, folder), load_tokenizer()).table()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = NearDuplicates(read_corpus_table(spark, folder)).groups()
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of the pattern spans, plus all spans formatted as ``kind:start:end``."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    annotated = detect_pii(
        read_corpus_table(spark, folder),
        ShapeTagger.fit(generate_synthetic_examples(spark)),
    )
    digest = F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, folder)
    predicted = LanguageIdentifier.fit(docs.filter(~is_held_out())).predict(docs)
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its distances from the nearest corpus language, and whether it is kept."""
    docs = read_corpus_table(spark, folder)
    return (
        QualityRules(build_language_profiles(docs))
        .apply(docs.select("doc_id", "text"))
        .drop("text")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many bytes of each document are in repeated passages, and a digest of the remaining bytes."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return remove_repeats(read_corpus_table(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and label with a ranking trained without the 20% holdout labels."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    ranking, reject_fraction = rank_by_labels(read_corpus_table(spark, folder), labels)
    predicted = F.col("accepted").cast("int").alias("predicted")
    return ranking.verdicts(reject_fraction).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and under a unigram baseline."""
    docs = read_corpus_table(spark, folder)
    held_out = is_held_out(remainder=1)
    model = HiddenMarkovModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into sequences and return the token IDs, length bucket, batch and slot of each."""
    return BucketPacker(load_tokenizer()).pack(
        read_corpus_table(spark, folder), with_tokens=True
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM split WHERE doc_id IS NULL)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, unnest(flatten(list_transform(
        widths, lambda width: list_transform(range(1, len(words) - width + 2), lambda place: {
            'place': place, 'phrase': array_to_string(words[place:place + width - 1], ' ')
        })
    )), recursive := true)
    FROM (SELECT *, (SELECT list(DISTINCT width) FROM windows) AS widths FROM split WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, and a digest of the matched item IDs."""
    return detect_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
