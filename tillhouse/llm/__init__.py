"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Spark partitions and shuffles the work,
and NumPy runs inside the tasks on a few megabytes of text at a time. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
