"""Operators that prepare text, pages and vectors as training data.

Functions of this package run in Python workers; they are shipped by value,
so executors need its public dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
