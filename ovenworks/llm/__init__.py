"""Preparing web documents as training text: filters, extraction, deduplication, redaction, encoding."""

import sys

from pyspark import cloudpickle

# The functions of this package travel with each job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
