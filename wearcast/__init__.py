"""Predictive maintenance for vehicle fleets on Apache Spark."""

import sys

from pyspark import cloudpickle

from wearcast.spec import FLEET, SeriesSpec

__all__ = ["FLEET", "SeriesSpec"]

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
