"""Locality-sensitive hash (LSH) keys, which limit a search to comparing the sets that share a key.

MinHash banding (Broder 1997) has a small, configurable false negative rate. Covering LSH (Pagh 2016; Pham and
Pagh 2016) has no false negatives, but needs more keys per set.

All MinHash values come from a single hash family, determined by the seed. A signature holds the values of its first n
functions, and each band is a slice of that signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.arrays import (
    flatten_values,
    from_matrix,
    list_lengths,
    run_starts,
    to_lists,
)
from reelkin.operators.similarity.sets import movie_sets, to_search_schema
from reelkin.settings import HASH_TABLES, SEED

HASH_BUDGET = 768

_MAX_BAND_WIDTH = 32
_MAX_SKETCH_WORDS = 8
# Fraction of the allowed false negative rate allocated to the sketch filter; the rest goes to the bands.
_SKETCH_FRACTION = 0.1

_MAX_COVERING_DEPTH = 10
_SIZE_CLASS_GROWTH = 1.25
_SIZE_CLASSES = np.unique(
    np.ceil(_SIZE_CLASS_GROWTH ** np.arange(150)).astype(np.int64)
)
# Prevents floating-point error from rounding an integer-valued bound down.
_EPSILON = 1e-6

_ELEMENTS_AT_ONCE = 50_000
_MAX_ENUMERATED_BUCKET_SIZE = 64


def signatures(
    sets: DataFrame, num_hashes: int = HASH_TABLES, seed: int = SEED
) -> DataFrame:
    """Compute the MinHash ``signature`` per ``id``: the minimum of each hash function over its non-empty ``elements``.

    Two signatures match at a given index with probability equal to the Jaccard similarity of their sets.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            values = _smallest_hashes(
                _hash_elements(batch, seed),
                list_lengths(batch["elements"]),
                num_hashes,
                seed,
            )
            yield pa.record_batch(
                {"id": batch["id"], "signature": from_matrix(values.astype(np.int64))}
            )

    return sets.select("id", "elements").mapInArrow(
        hash_batches, "id bigint, signature array<bigint>"
    )


def min_hash_arrays(
    ratings: DataFrame, num_hashes: int = HASH_TABLES, seed: int = SEED
) -> DataFrame:
    """Return the MinHash ``signature`` of each user with at least one movie."""
    return signatures(
        to_search_schema(movie_sets(ratings)), num_hashes, seed
    ).withColumnRenamed("id", "user_id")


def min_hashes(
    ratings: DataFrame, num_hashes: int = HASH_TABLES, seed: int = SEED
) -> DataFrame:
    """Explode the output of ``min_hash_arrays`` to one row per user and ``hash_idx``."""
    user_signatures = min_hash_arrays(ratings, num_hashes, seed)
    return user_signatures.select(
        "user_id", F.posexplode("signature").alias("hash_idx", "min_hash")
    )


@dataclass(frozen=True)
class BandingScheme:
    """MinHash LSH with ``count`` bands of ``width`` values. At similarity s, each band matches with probability s^width.

    One bit of each value also goes into a sketch (Li and König 2010), where it differs with probability (1 - s) / 2.
    Most false positives differ in more than ``differing_share`` of those bits and are pruned before comparison.
    """

    width: int
    count: int
    seed: int = SEED
    differing_share: float = 1.0

    @classmethod
    def plan(
        cls,
        threshold: float,
        false_negative_rate: float,
        seed: int = SEED,
        budget: int = HASH_BUDGET,
    ) -> BandingScheme | None:
        """Return the widest bands that meet ``false_negative_rate`` at ``threshold`` within ``budget`` hashes, if any.

        Wider bands produce fewer false positives, so a larger budget pays off as the number of sets grows.
        """
        for width in range(_MAX_BAND_WIDTH, 0, -1):
            if threshold**width * budget < 1:
                continue
            n_bands = math.ceil(
                math.log((1 - _SKETCH_FRACTION) * false_negative_rate)
                / math.log1p(-(threshold**width))
            )
            if width * n_bands <= budget:
                n_bits = max(1, 64 * cls(width, n_bands).sketch_words)
                hoeffding_margin = math.sqrt(
                    -math.log(_SKETCH_FRACTION * false_negative_rate) / (2 * n_bits)
                )
                return cls(width, n_bands, seed, (1 - threshold) / 2 + hoeffding_margin)
        return None

    @property
    def largest_listed_bucket(self) -> int:
        """Maximum bucket size for which pairs are enumerated rather than compared in tiles.

        An enumerated pair is scored once across all bands, whereas a tile is computed once per band.
        """
        return min(self.count, _MAX_ENUMERATED_BUCKET_SIZE)

    @property
    def sketch_words(self) -> int:
        return min(self.width * self.count // 64, _MAX_SKETCH_WORDS)

    @property
    def max_differing_bits(self) -> float:
        return 64 * self.sketch_words * self.differing_share

    @property
    def turns_strangers_away(self) -> bool:
        """Whether the sketch filter tends to reject disjoint sets, whose sketches differ in about half of their bits."""
        return self.sketch_words > 0 and self.differing_share < 0.5

    def may_be_similar(self, first: Column, second: Column) -> Column:
        """Check whether the Hamming distance between two sketches is at most ``max_differing_bits``."""
        word_indices = range(self.sketch_words)
        hamming_distance = sum(
            (F.bit_count(first[i].bitwiseXOR(second[i])) for i in word_indices),
            F.lit(0),
        )
        return hamming_distance <= self.max_differing_bits

    def sign(
        self, element_hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Compute the band keys and sketches of non-empty sets from their concatenated element hashes."""
        n_hashes = self.width * self.count
        values = _splitmix64_finalize(
            _smallest_hashes(element_hashes, sizes, n_hashes, self.seed)
            + _generate_odd_constants(self.seed, n_hashes)
        )
        bits = (values[:, : 64 * self.sketch_words] & 1).reshape(
            len(sizes), self.sketch_words, 64
        )
        keys = values.reshape(len(sizes), self.count, self.width).sum(axis=2)
        return keys, (bits << np.arange(64, dtype=np.uint64)).sum(axis=2)


@dataclass(frozen=True)
class CoveringScheme:
    """Covering LSH, which guarantees a shared key for any two sets with a similarity of at least ``threshold``.

    Such sets have a bounded symmetric difference. Elements are hashed into enough partitions that one partition holds
    fewer than ``depth`` differing elements. Each element also gets a ``depth``-bit code. Every non-zero bit mask selects
    the elements of a partition whose masked code has odd parity, and the sum of their hashes forms a key. Fewer than
    ``depth`` codes cannot span the code space, so some mask selects none of the differing elements.
    """

    threshold: float
    depth: int
    seed: int = SEED

    @classmethod
    def plan(
        cls, threshold: float, n_sets: int, n_elements: int, seed: int = SEED
    ) -> CoveringScheme | None:
        """Return the most selective scheme that is still much cheaper than an all-pairs comparison, if any."""
        n_differences = _max_difference_ratio(threshold) * n_elements + n_sets
        n_size_classes = 1 + math.log(1 / threshold, _SIZE_CLASS_GROWTH)
        # Key length grows with depth, and more sets require longer keys.
        target_depth = math.ceil(2 * math.log(n_sets) * n_differences / n_elements)
        for depth in range(min(target_depth, _MAX_COVERING_DEPTH), 0, -1):
            if (
                n_size_classes * n_differences * (2**depth - 1) / depth
                <= math.comb(n_sets, 2) / 4
            ):
                return cls(threshold, depth, seed)
        return None

    @property
    def largest_listed_bucket(self) -> int:
        return _MAX_ENUMERATED_BUCKET_SIZE

    def sign(
        self, element_hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Compute covering keys and empty sketches, with the same interface as ``BandingScheme.sign``.

        A pair is matched in the size class of its larger set, so each set gets keys for every class from its own up to
        that of its largest possible match.
        """
        first_classes, last_classes = np.searchsorted(
            _SIZE_CLASSES, [sizes, np.floor(sizes / self.threshold + _EPSILON)]
        )
        keys = [
            np.concatenate(
                [
                    self._in_class(set_hashes, max_size)
                    for max_size in _SIZE_CLASSES[first : last + 1]
                ]
            )
            for set_hashes, first, last in zip(
                np.split(element_hashes, run_starts(sizes)[1:]),
                first_classes,
                last_classes,
            )
        ]
        return keys, np.empty((len(sizes), 0), np.uint64)

    def _in_class(self, element_hashes: np.ndarray, max_size: int) -> np.ndarray:
        """Compute one size class's keys for all masks at once, using a Walsh-Hadamard transform of the per-code sums."""
        n_partitions = (
            int(_max_difference_ratio(self.threshold) * max_size + _EPSILON)
            // self.depth
            + 1
        )
        code_sums = np.zeros(n_partitions << self.depth, np.uint64)
        np.add.at(
            code_sums,
            element_hashes % len(code_sums),
            _splitmix64_finalize(element_hashes),
        )
        transformed = code_sums.reshape(n_partitions, *[2] * self.depth)
        for axis in range(1, self.depth + 1):
            even, odd = np.split(transformed, 2, axis)
            transformed = np.concatenate([even + odd, even - odd], axis)
        transformed = transformed.reshape(n_partitions, -1)
        mask_sums = (transformed[:, :1] - transformed[:, 1:]).ravel()
        return mask_sums + _splitmix64_finalize(
            np.arange(len(mask_sums), dtype=np.uint64)
            + _splitmix64_finalize(np.array([max_size], np.uint64))
        )


def compute_signatures(
    sets: DataFrame, *schemes: BandingScheme | CoveringScheme
) -> DataFrame:
    """Return one row of ``id``, ``size``, ``keys`` and ``sketch`` per set and scheme.

    ``sets`` must have an ``id`` and non-empty ``elements``.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            sizes = list_lengths(batch["elements"])
            for scheme in schemes:
                keys, sketches = scheme.sign(_hash_elements(batch, scheme.seed), sizes)
                key_lists = to_lists(
                    np.concatenate(keys).view(np.int64),
                    np.array([len(set_keys) for set_keys in keys]),
                )
                columns = [
                    batch["id"],
                    pa.array(sizes),
                    key_lists,
                    from_matrix(sketches.view(np.int64)),
                ]
                yield pa.record_batch(columns, names=["id", "size", "keys", "sketch"])

    return sets.mapInArrow(
        hash_batches, "id bigint, size bigint, keys array<bigint>, sketch array<bigint>"
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).to_batches(
            math.ceil(_ELEMENTS_AT_ONCE / list_lengths(batch["elements"]).mean())
        )


def _hash_elements(batch: pa.RecordBatch, seed: int) -> np.ndarray:
    return _splitmix64_finalize(
        flatten_values(batch["elements"]).astype(np.uint64)
        + _generate_odd_constants(seed, 1)
    )


def _smallest_hashes(
    element_hashes: np.ndarray, sizes: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return one MinHash signature per row. Each hash multiplies by its own odd constant, permuting the 32-bit values."""
    elements = element_hashes.astype(np.uint32)
    offsets = run_starts(sizes)
    multipliers = _generate_odd_constants(seed, num_hashes).astype(np.uint32)
    return np.column_stack(
        [
            np.minimum.reduceat(elements * multiplier, offsets)
            for multiplier in multipliers
        ]
    )


def _max_difference_ratio(threshold: float) -> float:
    """Return the maximum symmetric difference of two sets at this similarity, relative to the larger set's size."""
    return 2 * (1 - threshold) / (1 + threshold)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _generate_odd_constants(seed: int, count: int) -> np.ndarray:
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return _splitmix64_finalize(steps + np.uint64(seed % 2**64)) | 1
