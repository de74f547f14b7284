"""Labelled readouts in a packed format optimised for repeated reads during training.

Each readout's inputs are serialised as one binary value of doubles. Parquet and Arrow copy binary values in bulk, but
encode and decode arrays element by element, which costs as much as computing the features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from wearcast.functions.columns import double_array
from wearcast.operators import splits
from wearcast.operators.batches import with_spooled_output
from wearcast.sources.shared import materialised

# MLlib rejects NaN. This sentinel is below every real value, so a split can isolate missing values and sends them left.
MISSING = -1e30
# Transpose in small blocks so that both source and destination stay in the CPU cache.
_TRANSPOSE_BLOCK_ROWS = 256
# Higher compression levels are slower and do not compress doubles any better.
_FAST_ZSTD = {"parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class Examples:
    """Materialised ``rows`` with their ``inputs`` packed into ``_inputs`` and a hash ``_key`` for sampling.

    Models can score ``rows`` directly, which is cheaper than scoring the unpacked ``features``.
    """

    inputs: tuple[str, ...]
    rows: DataFrame

    @classmethod
    def of(cls, features: DataFrame, inputs: Sequence[str]) -> "Examples":
        """Pack and materialise a feature table. Columns other than ``inputs`` are unchanged.

        The output is partitioned by ``split`` and ``fold``, if present, to allow partition pruning.
        """
        partition_cols = [
            name
            for name in ("split", "fold")
            if name in features.columns and name not in inputs
        ]
        passthrough_cols = [
            name for name in features.columns if name not in (*inputs, *partition_cols)
        ]
        array_df = features.select(
            *passthrough_cols,
            double_array(inputs, MISSING).alias("_inputs"),
            *partition_cols
        )
        keyed_df = array_df.select(
            "_inputs", F.hash("*").alias("_key"), *passthrough_cols, *partition_cols
        )
        schema = StructType(
            [StructField("_inputs", BinaryType()), *keyed_df.schema[1:]]
        )
        packed_df = keyed_df.mapInArrow(
            with_spooled_output(_to_bytes), schema
        ).withMetadata("_inputs", {"inputs": list(inputs)})
        return cls(
            tuple(inputs), materialised(packed_df, partition_cols, "zstd", _FAST_ZSTD)
        )

    @cached_property
    def class_counts(self) -> tuple[int, int]:
        """The healthy and repaired row counts, cached across fits."""
        return splits.class_counts(self.rows)

    def where(self, condition: Column | str) -> "Examples":
        return replace(self, rows=self.rows.where(condition))

    def in_split(self, split: str) -> "Examples":
        return replace(self, rows=splits.in_split(self.rows, split))

    def vectors(self, inputs: Sequence[str]) -> DataFrame:
        """Return ``label`` and the given ``inputs`` assembled into the MLlib vector column ``features``."""
        return self.features().select(
            "label", array_to_vector(double_array(inputs, MISSING)).alias("features")
        )

    def features(self) -> DataFrame:
        """Unpack ``_inputs`` into one column per input."""
        inputs = self.inputs
        passthrough_schema = self.rows.drop("_inputs", "_key").schema

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = unpack_inputs(batch["_inputs"], range(len(inputs)))
                input_arrays = (
                    pa.array(values, mask=values == MISSING) for values in matrix
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_schema.names).columns, *input_arrays],
                    [*passthrough_schema.names, *inputs],
                )

        schema = StructType(
            [*passthrough_schema, *(StructField(name, DoubleType()) for name in inputs)]
        )
        return self.rows.mapInArrow(unpack_batches, schema)


def get_packed_input_names(df: DataFrame) -> list[str]:
    """Return the input names in the ``_inputs`` column metadata, or an empty list if ``df`` is not packed."""
    return (
        df.schema["_inputs"].metadata.get("inputs", [])
        if "_inputs" in df.columns
        else []
    )


def unpack_inputs(packed: pa.Array, places: Sequence[int]) -> np.ndarray:
    """Decode a batch of ``_inputs`` into a matrix with one row per input index in ``places``."""
    matrix = np.empty((len(places), len(packed)))
    places = np.array(places, np.intp)
    for start in range(0, len(packed), _TRANSPOSE_BLOCK_ROWS):
        block = packed.slice(start, _TRANSPOSE_BLOCK_ROWS).to_numpy(
            zero_copy_only=False
        )
        matrix[:, start : start + len(block)] = (
            np.frombuffer(b"".join(block)).reshape(len(block), -1).T[places]
        )
    return matrix


def _to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = batch["_inputs"].flatten().to_numpy()
        fixed_binary = pa.Array.from_buffers(
            pa.binary(values.nbytes // len(batch)),
            len(batch),
            [None, pa.py_buffer(values)],
        )
        yield batch.set_column(0, "_inputs", fixed_binary.cast(pa.binary()))
