"""Text corpus preparation for language model training. Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
