"""Operators that prepare text collections for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a lake folder.  The functions that run inside Python workers
are shipped by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
