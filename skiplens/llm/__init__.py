"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Work that SQL functions cannot
express runs in Arrow batches inside Spark tasks; the modules here are sent to
the executors by value, so those need the third-party libraries but no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
