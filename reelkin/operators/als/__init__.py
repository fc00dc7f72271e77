"""Matrix factorization by alternating least squares (ALS).

Minimizes the same loss as ``pyspark.ml.recommendation.ALS``. That estimator is not used because it supports only
32-bit ids, has no row weights for merging duplicate ratings, and keeps all rows of a user or movie in one task.
"""
