"""Corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
