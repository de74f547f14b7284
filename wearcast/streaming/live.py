"""Shared streaming utilities for deduplication and query startup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on ``id_column``.

    Spark's streaming deduplication has no map-side combine, so a heavily duplicated ID would skew a single task.
    To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame with its micro-batch handler and a reader for the current result.

    The checkpoint is stored under ``folder``, so a table created with the same folder resumes from the previous run.
    """

    folder: str
    updates: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query, with an optional trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.on_batch)
        )
        with _use_rocksdb_state_store(self.updates.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the resulting table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this context; unbounded deduplication state would exhaust the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
