"""Text corpus preparation for language model training.

`jobs` contains the entry points, which read a directory of tables. The underlying operators take and return
DataFrames. Nothing else in flowlens imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
