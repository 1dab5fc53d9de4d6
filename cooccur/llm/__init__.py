"""Preparing text corpora for language-model training: filters, deduplication,
extraction, mixing and sharding of documents, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the executors
# need no installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
