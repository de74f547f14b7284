"""Helpers for materialising intermediate DataFrames and for joining and aggregating on skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from wearcast.sources.shared import materialised

BROADCAST_BYTES_SETTING = "spark.wearcast.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALT_COLUMN = "_salt"


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialised(df, compression="zstd")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of the materialised ``df`` is within ``BROADCAST_BYTES_SETTING``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    n_bytes = df.count() * 8 * (len(df.columns) + 2)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if variable_width_cols and 0 < n_bytes <= max_bytes:
        n_bytes += df.agg(
            F.sum(F.octet_length(F.to_json(F.struct(*variable_width_cols))))
        ).first()[0]
    return n_bytes <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialised ``df`` if it fits. Otherwise the join shuffles, so avoid skewed keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on possibly skewed keys: broadcast the materialised ``lookup_df`` if it fits, else use a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, salting with a hash of ``salt_by`` to spread each key across partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no replication cost.
    """
    salted = _with_salt(df, salt_by)
    replicated_lookup = (
        salted.select(*keys, _SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    output_col: str,
    agg_func: Callable,
    value: Column | str,
) -> DataFrame:
    """Add ``output_col``, the ``F.sum``, ``F.min`` or ``F.max`` of ``value`` per key, using salting to avoid skew."""
    salted = _with_salt(df, salt_by)
    partial_aggs = salted.groupBy(*keys, _SALT_COLUMN).agg(
        agg_func(value).alias(output_col)
    )
    final_aggs = partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(final_aggs, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
