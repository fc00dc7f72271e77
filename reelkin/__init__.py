"""Rating analytics on Spark: ingestion, user similarity, dataset splits, recommenders and evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy helpers with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
