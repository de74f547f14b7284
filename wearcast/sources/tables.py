"""Input tables: ``<data_dir>/<name>.parquet``, each a Parquet file or a folder of Parquet files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it has too few row groups to use the cores."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches, with ``max_batch_bytes`` as a soft size limit."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
