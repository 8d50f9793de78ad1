"""Operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers with the tasks that
# use them, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
