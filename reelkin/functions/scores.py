"""Similarity, correlation and recommendation quality metrics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.arrays import from_matrix, to_matrix

# A correlation this close to zero is floating-point noise.
_EPSILON = 1e-9


def intersection_size(left: Column, right: Column) -> Column:
    """Count the distinct elements common to both arrays."""
    return F.size(F.array_intersect(left, right)).cast("bigint")


def jaccard(n_common: Column, size_1: Column, size_2: Column) -> Column:
    """Compute Jaccard similarity from the intersection and set sizes. Returns null if both sets are empty."""
    return F.try_divide(n_common, size_1 + size_2 - n_common)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs. Returns null instead of raising if a column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return (
        F.when(F.abs(r) <= _EPSILON, 0.0).when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    )


def rmse(prediction: Column, actual: Column) -> Column:
    """Aggregate: root mean squared error."""
    error = prediction - actual
    return F.sqrt(F.avg(error * error))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def pack_vector(vector: Column) -> Column:
    """Serialize a vector to raw float32 bytes, which transfer to the ``dot`` UDF much faster than a list."""

    @F.arrow_udf("binary")
    def to_bytes(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            to_matrix(vectors).astype(np.float32, copy=False), packed=True
        )

    return to_bytes(vector)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of non-null, equal-length vectors (lists or packed), summing left to right in float64."""

    @F.arrow_udf("double")
    def dot_product(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        terms = np.multiply(
            to_matrix(left_vectors), to_matrix(right_vectors), dtype=float
        )
        return pa.array(terms.cumsum(axis=1, out=terms)[:, -1])

    return dot_product(left, right)


def precision_at(k: Column, hit_ranks: Column) -> Column:
    """Compute precision@k. Here and below, ``hit_ranks`` holds the ranks of relevant items up to k, ascending."""
    return F.try_divide(F.size(hit_ranks), k)


def average_precision_at(k: Column, hit_ranks: Column, n_relevant: Column) -> Column:
    """Compute AP@k: the sum of the precision at each hit, divided by the maximum possible number of hits."""
    return F.try_divide(
        array_sum(F.transform(hit_ranks, lambda rank, i: (i + 1) / rank)),
        F.least(n_relevant, k),
    )


def ndcg_at(k: Column, hit_ranks: Column, n_relevant: Column) -> Column:
    """Compute NDCG@k: the DCG of the hits, divided by the DCG of an ideal ranking with all relevant movies first."""

    def dcg(ranks: Column) -> Column:
        return F.aggregate(
            ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )

    max_hits = F.least(n_relevant, k)
    return F.when(max_hits > 0, dcg(hit_ranks) / dcg(F.sequence(F.lit(1), max_hits)))
