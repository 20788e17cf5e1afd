"""Text corpus preparation for language model training: cleaning, deduplication, scoring, tokenization and auditing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its task code without having the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
