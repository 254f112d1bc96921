"""Cleaning, the sales fact, and everything reported from it."""

import sys

from pyspark import cloudpickle

# The few functions that run in Python travel with each job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
