"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` (long) and `text` columns. Null text is treated as empty, and any
extra columns are ignored regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
