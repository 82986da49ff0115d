"""Operators that prepare text and vector corpora for model training.

Functions of this package that run inside tasks are sent to the executors with each job, so a cluster
needs only the third-party libraries, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
