"""Demand forecasting: features, the naive baseline, cohort models, per-store models and planning."""

import sys

from pyspark import cloudpickle

# Pickle this package's executor-side functions by value, so executors do not need storelens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
