"""Near-duplicate detection with SimHash (Charikar 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelkin.functions.arrays import positions_in_runs, run_starts
from reelkin.llm.anchors import BITS, find_spanning_edges
from reelkin.llm.documents import compute_text_columns, row_key, unused_column_name
from reelkin.llm.kernels.words import WHITESPACE_SPLIT_TABLE, Words
from reelkin.operators.components import connected_components
from reelkin.operators.skew import skew_join, disable_broadcast
from reelkin.settings import SEED
from reelkin.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """Compute the SimHash of ``text``: each bit is set if over half of its shingles' XXH64 hashes have it set.

    The text is split on whitespace and A-Z is lowercased. A shingle is a word n-gram joined by spaces, weighted by its
    frequency. A text shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts, WHITESPACE_SPLIT_TABLE.lower())
        data, offsets = words.joined()
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = (words.counts - widths + 1) * (words.counts > 0)
        starts = np.repeat(run_starts(words.counts), n_shingles) + positions_in_runs(
            n_shingles
        )
        bounds = zip(
            offsets[starts].data,
            (offsets[starts + np.repeat(widths, n_shingles)] - 1).data,
        )
        hashes = np.fromiter(
            (xxh64_intdigest(data[start:end], seed) for start, end in bounds),
            "<u8",
            len(starts),
        )
        return {"fingerprint": _majority_bits(hashes, n_shingles)}

    return compute_text_columns(compute_fingerprints, "fingerprint bigint")[
        "fingerprint"
    ]


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each run of hashes. Bits are counted from a histogram of each byte's values."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


class NearDuplicates:
    """Clusters documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts with no words have fingerprint 0 and are linked like any other. Fingerprints are deduplicated before the
    search, so a group of exact duplicates costs the same as one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        max_distance: int = MAX_DISTANCE,
    ) -> None:
        if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
            raise ValueError(
                f"A shingle has at least one word, and the distance is from 0 to {BITS // 2 - 1} bits"
            )
        self._docs = docs
        hashed = materialize(
            docs.select(
                row_key().alias("row"), fingerprint(shingle_words).alias("fingerprint")
            )
        )
        distinct_fingerprints = materialize(hashed.select("fingerprint").distinct())
        labels = connected_components(
            materialize(find_spanning_edges(distinct_fingerprints, max_distance))
        )
        labeled = skew_join(
            hashed, labels.toDF("fingerprint", "label"), "fingerprint", "left"
        )
        self._members = labeled.withColumn("label", F.coalesce("label", "fingerprint"))

    def groups(self) -> DataFrame:
        """Return only ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each document.

        A component's id is its minimum ``doc_id``, which is null only if every ``doc_id`` in it is null.
        """
        members = self._members.select("row.doc_id", "fingerprint", "label")
        components = members.groupBy("label").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("size")
        )
        return skew_join(
            members, materialize(components.filter(F.col("size") > 1)), "label", "left"
        ).select(
            "doc_id",
            "fingerprint",
            F.coalesce("least", "doc_id").alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("component_size"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row of ``docs`` with the lowest ``doc_id`` per group, nulls last. Duplicate rows appear once."""
        key = unused_column_name(self._docs, "row")
        min_row_key = F.min(F.struct(F.col("row.doc_id").isNull(), "row"))["row"]
        canonical_keys = (
            self._members.groupBy("label").agg(min_row_key.alias(key)).select(key)
        )
        distinct_docs = self._docs.withColumn(key, row_key()).dropDuplicates([key])
        return distinct_docs.join(
            disable_broadcast(canonical_keys), key, "left_semi"
        ).drop(key)
