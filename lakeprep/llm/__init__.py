"""Operators that prepare text for training language models, and the queries that apply them.

Nothing else in the library imports this subpackage. Each module holds one operator over
DataFrames; ``jobs`` has one function ``(spark, folder) -> DataFrame`` per stored table it serves.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors' Python workers by value, so those need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
