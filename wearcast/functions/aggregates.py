"""Aggregate functions whose results are compared against exact thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounded_mean(column: str) -> Column:
    """Return the mean clamped to [min, max], since floating-point error can exceed it: avg(0.4, 0.4, 0.4) > 0.4."""
    return F.least(F.greatest(F.avg(column), F.min(column)), F.max(column))
