"""Retail demand analytics and quantile forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
