"""Rating analytics and clustering evaluation on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that the NumPy helpers used in tasks are serialized with them
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
