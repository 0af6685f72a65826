"""Structured Streaming jobs.

Each job is a `StreamJob`, followed by an entry point `(spark, data_dir)` that replays a stored
table through it and returns the final contents of the job's output table.
"""

import sys

from pyspark import cloudpickle

# Pickle the stateful processors by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
