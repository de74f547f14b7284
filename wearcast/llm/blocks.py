"""Shuffle per-word or per-suffix records in compressed blocks instead of one row per record.

Records are scattered to buckets by key, and each bucket's results are gathered by document. Both phases run
``groupBy(...).applyInArrow(...)`` over rows containing one block each. The bucket count scales with the data, so a
bucket always fits in a task. Fan-out is capped at 1,024 groups per task to keep blocks large. More buckets require
multiple shuffle rounds, each of which resolves more bits of the bucket ID and may pre-aggregate.

Task input is sorted deterministically, so a retried task writes the same blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wearcast.llm.arrays import run_starts, mix64

FAN_OUT_BITS_SETTING = "spark.wearcast.llm.fanOutBits"
_DEFAULT_FAN_OUT_BITS = 10
# Each lane (shuffle key) gets its own task up to this limit; beyond it, a task processes several lanes sequentially.
_MAX_TASKS = 2**17
_BLOCK_SCHEMA = "lane int, is_reply boolean, block binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"lane": pa.int32(), "is_reply": pa.bool_(), "block": pa.binary()}
)


def compute_bucket_bits(spark: SparkSession, n_records: float, bucket_size: int) -> int:
    """Return the bucket ID bit width for at most ``bucket_size`` records per bucket and a bucket for every core."""
    n_buckets = max(
        2, spark.sparkContext.defaultParallelism, math.ceil(n_records / bucket_size)
    )
    return (n_buckets - 1).bit_length()


def pack(columns: np.ndarray) -> bytes:
    """Compress int64 columns into a block. Values are split into byte planes so that unused bytes compress away."""
    planes = (
        np.ascontiguousarray(columns, "<i8")
        .view(np.uint8)
        .reshape(len(columns), -1, 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(columns)]) + zstandard.compress(planes.tobytes(), 1)


def unpack(blocks: Iterable[bytes]) -> np.ndarray:
    """Decompress blocks and concatenate their records into a single set of columns."""
    parts = []
    for block in blocks:
        planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
            block[0], 8, -1
        )
        parts.append(planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0])
    return np.concatenate(parts, axis=1)


@dataclass(frozen=True)
class ShuffleWriter:
    """Partitions a task's records and serialises them into block rows.

    Attributes:
        bits: the bit width of a bucket ID.
        step: the number of bits resolved per shuffle round.
        fixed: the number of leading bits already resolved, which all records in this task share.
        lane: this task's shuffle key or partition ID, used to salt the unresolved bits and balance the load.
    """

    bits: int
    step: int
    fixed: int
    lane: int

    @property
    def is_final(self) -> bool:
        """Whether this task holds all records of its bucket."""
        return self.fixed >= self.bits

    def forward(
        self, buckets: np.ndarray, pack_rows: Callable[[np.ndarray], bytes]
    ) -> pa.RecordBatch:
        """Route records towards ``buckets``. ``pack_rows`` builds a block from an ascending array of row indices."""
        return self._deal(buckets, pack_rows, self.fixed, is_reply=False)

    def forward_by_key(self, *columns: np.ndarray) -> pa.RecordBatch:
        """Route int64 columns towards their buckets, hash-partitioning on the first column."""
        return self._deal_columns(columns, self.fixed, is_reply=False)

    def reply(self, *columns: np.ndarray) -> pa.RecordBatch:
        """Route int64 columns back to their documents. The first column holds the document IDs."""
        return self._deal_columns(columns, 0, is_reply=True)

    def _deal_columns(
        self, columns: Sequence[np.ndarray], resolved_bits: int, is_reply: bool
    ) -> pa.RecordBatch:
        table = np.stack(columns, dtype=np.int64)
        buckets = (mix64(table[0]) >> np.uint64(64 - self.bits)).astype(np.int64)
        return self._deal(
            buckets,
            lambda indices: pack(table.take(indices, axis=1)),
            resolved_bits,
            is_reply,
        )

    def _deal(
        self,
        buckets: np.ndarray,
        pack_rows: Callable,
        resolved_bits: int,
        is_reply: bool,
    ) -> pa.RecordBatch:
        unresolved_bits = max(0, self.bits - resolved_bits - self.step)
        prefixes = buckets >> unresolved_bits
        # The prefixes differ only in their last `step` bits, and NumPy sorts 16-bit integers in linear time.
        order = np.argsort(prefixes.astype(np.uint16), kind="stable")
        starts = run_starts(prefixes[order])
        lanes = (
            prefixes[order[starts]] << unresolved_bits | self.lane % 2**unresolved_bits
        )
        blocks = [pack_rows(indices) for indices in np.split(order, starts)[1:]]
        return pa.record_batch(
            [lanes, [is_reply] * len(blocks), blocks], _BLOCK_ARROW_SCHEMA
        )


def scatter_gather(
    df: DataFrame,
    bits: int,
    map_fn: Callable[
        [Iterator[pa.RecordBatch], ShuffleWriter], Iterable[pa.RecordBatch]
    ],
    reduce_fn: Callable[[list[bytes], ShuffleWriter], Iterable[pa.RecordBatch]],
    reply_columns: Sequence[str],
) -> DataFrame:
    """Scatter records from ``df`` to ``2**bits`` buckets and gather the replies by document.

    ``map_fn`` processes a partition of ``df``, and ``reduce_fn`` processes the blocks shuffled to a task. Both yield
    batches built by their writer. Until the writer ``is_final``, ``reduce_fn`` must forward all unresolved records.

    Returns ``doc_id`` and an ``array<long>`` for each of ``reply_columns``, for documents with at least one reply.
    """
    step = min(
        16,
        int(df.sparkSession.conf.get(FAN_OUT_BITS_SETTING, str(_DEFAULT_FAN_OUT_BITS))),
    )

    def map_partition(batches):
        yield from map_fn(
            batches, ShuffleWriter(bits, step, 0, TaskContext.get().partitionId())
        )

    def make_scatter_fn(resolved_bits):
        def scatter(key, table):
            blocks = table["block"].filter(pc.invert(table["is_reply"])).to_pylist()
            out = (
                reduce_fn(
                    sorted(blocks),
                    ShuffleWriter(bits, step, resolved_bits, key[0].as_py()),
                )
                if blocks
                else []
            )
            replies = (
                table.filter(table["is_reply"])
                .select(_BLOCK_ARROW_SCHEMA.names)
                .cast(_BLOCK_ARROW_SCHEMA)
            )
            return pa.Table.from_batches(
                [*out, *replies.to_batches()], _BLOCK_ARROW_SCHEMA
            )

        return scatter

    def make_gather_fn(resolved_bits):
        def gather(key, table):
            columns = unpack(sorted(table["block"].to_pylist()))
            return pa.Table.from_batches(
                [
                    ShuffleWriter(
                        bits, step, resolved_bits, key[0].as_py()
                    ).forward_by_key(*columns)
                ]
            )

        return gather

    def group_by_document(table):
        doc_ids, *columns = unpack(table["block"].to_pylist())
        order = np.argsort(doc_ids)
        starts = run_starts(doc_ids[order])
        offsets = pa.array(np.append(starts, len(doc_ids)), pa.int32())
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[order]) for column in columns
        )
        return pa.table(
            [doc_ids[order[starts]], *list_arrays], names=["doc_id", *reply_columns]
        )

    def group_by_lane(blocks_df):
        return blocks_df.repartitionById(min(2**bits, _MAX_TASKS), "lane").groupBy(
            "lane"
        )

    blocks_df = df.sortWithinPartitions(*df.columns).mapInArrow(
        map_partition, _BLOCK_SCHEMA
    )
    for resolved_bits in range(step, bits + step, step):
        blocks_df = group_by_lane(blocks_df).applyInArrow(
            make_scatter_fn(resolved_bits), _BLOCK_SCHEMA
        )
    for resolved_bits in range(step, bits, step):
        blocks_df = group_by_lane(blocks_df).applyInArrow(
            make_gather_fn(resolved_bits), _BLOCK_SCHEMA
        )
    schema = ", ".join(
        ["doc_id long", *(f"{name} array<long>" for name in reply_columns)]
    )
    return group_by_lane(blocks_df).applyInArrow(group_by_document, schema)
