"""Missing-value helpers. Both null and NaN are treated as missing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from wearcast.functions.columns import quote


def nan_to_null(column: str) -> Column:
    """Cast ``column`` to double and replace NaN with null."""
    return F.expr(f"nanvl(double({quote(column)}), NULL)")


def filled_sql(column: str, fill_value: float) -> str:
    """Return SQL that casts ``column`` to double and fills missing values. ``fill_value`` must be finite."""
    return f"nanvl(coalesce(double({quote(column)}), {fill_value}D), {fill_value}D)"


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is missing or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    null_checks = ", ".join(f"{quote(column)} IS NULL" for column in columns)
    return F.expr(f"size(array_remove(array({null_checks}), false))")


def is_missing_sql(field: StructField, empty_text: bool = False) -> str:
    """Return a SQL predicate for a missing value of any type. Set ``empty_text`` to also treat '' as missing."""
    column = quote(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    if empty_text and isinstance(field.dataType, StringType):
        return f"({column} IS NULL OR {column} = '')"
    return f"({column} IS NULL)"
