"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and packing.

Operators that annotate documents preserve every input row and column. Their output columns overwrite input
columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
