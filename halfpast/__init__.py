"""Intraday equity panels on Spark: targets, lag features, regimes and scoring as of 15:30."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
