"""Prepare a text corpus for language-model training: extract, filter, deduplicate and pack.

Each operator is a function over DataFrames. It reads only the columns it names, so extra input
columns cannot collide with its own, and it treats null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
