"""Operators that prepare text for training language models: cleaning, deduplication, mixing and sharding.

Each operator reads the columns it needs from ``doc_id`` (an integer), ``text``, ``lang`` and ``source``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
