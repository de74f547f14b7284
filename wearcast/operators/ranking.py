"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, n: int, order_by: Sequence[str | Column], rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, ranked from 1.

    Each task keeps at most ``n`` rows, and the window runs only on the final ``n``.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
