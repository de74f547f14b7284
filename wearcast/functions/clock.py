"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearcast.functions.columns import quote

MICROS_PER_DAY = 86_400_000_000


def to_micros(column: str) -> Column:
    """Return microseconds since 0001-01-01. Never negative, so integer division yields equal-width time blocks."""
    return F.expr(
        f"({quote(column)} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND"
    )


def week_start(column: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = F.col(column).cast("date")
    return F.date_sub(day, F.weekday(day))
