"""Arrow batch helpers for wide tables, where exploding to one row per cell would cost more than the computation."""

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Transform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def to_column_matrix(arrays: pa.ListArray, n_columns: int) -> np.ndarray:
    """Convert arrays of ``n_columns`` doubles to a matrix of shape ``(n_columns, len(arrays))``. Nulls become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(arrays), n_columns).T)


def with_spooled_output(transform: Transform) -> Transform:
    """Wrap a ``mapInArrow`` transform to spool its output to a temporary file until all input has been consumed.

    Spark and its Python worker share one socket. A worker that writes a lot of output while still receiving input can
    fill the socket buffers in both directions and deadlock the task.
    """

    def spool_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(batches)
        if (batch := next(results, None)) is None:
            return
        with tempfile.TemporaryFile() as spool_file:
            with pa.ipc.new_stream(spool_file, batch.schema) as writer:
                writer.write_batch(batch)
                for batch in results:
                    writer.write_batch(batch)
            spool_file.seek(0)
            yield from pa.ipc.open_stream(spool_file)

    return spool_output


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the resulting arrays of ``shape`` element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [sum(map(batch_fn, batches), np.zeros(shape)).tobytes()]}
        )

    partial_sums = df.mapInArrow(sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total).reshape(shape)
    )
    return np.zeros(shape) + partial_sums.treeAggregate(0.0, np.add, np.add)
