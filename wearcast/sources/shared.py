"""Shared storage for intermediate results that must survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wearcast.errors import WearcastError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise WearcastError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="wearcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/wearcast-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it is not recomputed downstream and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialised(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialise ``df`` as Parquet. Unlike ``checkpointed``, allows column and partition pruning on large tables."""
    folder = new_temp_path(df.sparkSession)
    df.write.options(**(options or {})).parquet(
        folder, partitionBy=list(partition_by) or None, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)
