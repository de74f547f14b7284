"""Helpers built on the Hadoop FileSystem API for folder operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the entries named ``<prefix><n>`` in ``folder``, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Filter in the JVM to avoid a Py4J call for each non-matching file.
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
    )
    suffixes = (status.getPath().getName().removeprefix(prefix) for status in statuses)
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of ``path`` in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and yield its qualified URI. Only that folder is deleted on exit."""
    fs, hadoop_path = _get_fs_and_path(
        spark, f"{parent.rstrip('/')}/wearcast-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    try:
        yield fs.makeQualified(hadoop_path).toUri().toASCIIString()
    finally:
        fs.delete(hadoop_path, True)
