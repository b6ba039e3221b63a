"""Text corpus preprocessing for language model training: cleaning, deduplication and encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
