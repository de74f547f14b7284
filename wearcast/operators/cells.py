"""Unpivot wide tables to long format: one row per cell, with the source column's index in ``_column_no``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import double_array, name_array


def explode_cells(df: DataFrame, id_cols: Sequence[str], values: Column) -> DataFrame:
    """Explode the ``values`` array into one row per element, with ``id_cols``, ``_column_no`` and ``_value``."""
    # Build the array in a separate projection so the explode has a narrow input and Spark fuses it with later operators.
    # posexplode_outer stops Catalyst from inferring an empty-array filter, which would build the array a second time.
    packed_df = df.select(*id_cols, values.alias("_values"))
    return packed_df.select(
        *id_cols, F.posexplode_outer("_values").alias("_column_no", "_value")
    )


def explode_non_missing(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the numeric ``columns`` with ``explode_cells``, dropping null and NaN values."""
    return explode_cells(df, id_cols, double_array(columns)).where("_value IS NOT NULL")


def column_name(columns: Sequence[str]) -> Column:
    """Look up the column name for the index in ``_column_no``."""
    return name_array(columns)[F.col("_column_no")].alias("column_name")


def pad_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each of ``columns`` missing from ``df``, which is keyed by ``_column_no``."""
    all_columns_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS _column_no"
    )
    return all_columns_df.join(F.broadcast(df), "_column_no", "left")
