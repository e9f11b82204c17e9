"""Explainable risk modelling on tabular exam data, built on Spark DataFrames.

Functions of this package run inside Spark tasks (Arrow batch functions for tree
scoring and attribution). They are pickled by value, so executors run them
without the package being installed on every worker.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
