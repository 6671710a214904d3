"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
