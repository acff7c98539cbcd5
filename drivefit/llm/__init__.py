"""Operators that prepare text, vectors and conversations as training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
