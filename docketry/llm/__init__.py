"""Operators that prepare a text corpus for training language models.

Operators select only the columns they need, so extra input columns never collide with internal
ones, and all handle ids consistently: see `corpus.deduplicate_by_id`. Task memory is bounded by
the operator's chunk size or the longest single text, whichever is greater.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
