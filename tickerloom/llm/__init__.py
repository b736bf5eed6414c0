"""Operators that turn a text corpus into training data for a language model.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless documented otherwise,
operators pass all other columns through and overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
