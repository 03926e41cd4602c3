"""Operators for preparing language-model training data.

Worker functions are sent to the executors by value, so a cluster needs numpy
and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
