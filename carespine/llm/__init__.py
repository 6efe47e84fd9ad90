"""Operators that prepare text corpora for training language models.

Each module implements one operator on plain DataFrames; `jobs` applies them to a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
