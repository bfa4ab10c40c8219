"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames. `jobs` applies them to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
