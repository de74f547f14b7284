"""An append-only sink for ``foreachBatch`` that tolerates replays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from wearcast.operators.keys import latest_per_key
from wearcast.sources import folders
from wearcast.sources.store import Store
from wearcast.sources.tables import small_table
from wearcast.streaming.buckets import BUCKET, Buckets

BATCH_ID = "batch_id"
BATCHES_PER_SNAPSHOT = 50
# Snapshot only when new rows exceed this fraction of the last snapshot, keeping total size linear in the changes.
_NEW_SHARE_PER_SNAPSHOT = 0.25
_SNAPSHOTS = "_snapshots"


class ChangeLog:
    """A keyed, merge-on-read table stored as one Parquet directory ``batch_id=<n>`` of upserts per micro-batch.

    Each key resolves to the row with the highest ``precedence``, by default the one from the latest batch. Replaying
    a batch after a failure appends the same rows again and leaves the result unchanged. The log is periodically
    compacted into a snapshot, after which earlier batch directories are no longer read. Pass ``buckets`` if the log
    is queried by vehicle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        precedence: Sequence[str | Column] = (BATCH_ID,),
        buckets: Buckets | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.precedence = precedence
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._buckets = buckets
        self._partitions = [BUCKET] if buckets else []
        self._snapshots = Store(spark, f"{folder}{_SNAPSHOTS}")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return it re-read from Parquet, so it can be reused without recomputation."""
        if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
            snapshot, deltas = self._stored(before=batch_id)
            if deltas.count() > _NEW_SHARE_PER_SNAPSHOT * snapshot.count():
                compacted = self._laid_out(self.latest(snapshot.unionByName(deltas)))
                self._snapshots.write(f"before_{batch_id}", compacted, self._partitions)
        folder = _batch_folder(self.folder, batch_id)
        self._laid_out(rows.select(*self.schema.names)).write.parquet(
            folder, "append", self._partitions or None
        )
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .select(*self.schema.names)
        )

    def changes(
        self, before: int | None = None, among: Column | None = None
    ) -> DataFrame:
        """Return the stored rows with their ``BATCH_ID``, including superseded versions not yet compacted.

        ``before`` excludes an in-progress batch. ``among`` is a pruning predicate from ``Buckets.holding``.
        """
        snapshot, deltas = self._stored(before)
        rows = snapshot.unionByName(deltas)
        return (rows if among is None else rows.where(among)).drop(*self._partitions)

    def latest(self, changes: DataFrame) -> DataFrame:
        """Deduplicate ``changes`` by key, keeping the row with the highest precedence."""
        return latest_per_key(changes, self.key, self.precedence)

    def current(self) -> DataFrame:
        """Return the current state of the table."""
        return self.latest(self.changes()).drop(BATCH_ID)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return self._buckets.lay_out(rows) if self._buckets else rows

    def _stored(self, before: int | None) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and the changes appended since."""
        start = _last_snapshot(self._snapshots)
        batch_ids = folders.list_child_numbers(self.spark, self.folder, f"{BATCH_ID}=")
        paths = [
            _batch_folder(self.folder, n)
            for n in batch_ids
            if start <= n and (before is None or n < before)
        ]
        snapshot_paths = [self._snapshots.folder(f"before_{start}")] if start else []
        return self._read(snapshot_paths), self._read(paths, basePath=self.folder)

    def _read(self, paths: Sequence[str], **options: str) -> DataFrame:
        partition_fields = [
            StructField(name, IntegerType()) for name in self._partitions
        ]
        schema = StructType(
            [*self.schema, StructField(BATCH_ID, LongType()), *partition_fields]
        )
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*paths) if paths else small_table(self.spark, [], schema)


def list_superseded_folders(spark: SparkSession, stream_folder: str) -> list[str]:
    """List a stream's batch and snapshot directories that are superseded by a later snapshot."""
    superseded = []
    for name in folders.list_children(spark, stream_folder):
        if name.endswith(_SNAPSHOTS):
            snapshots = Store(spark, f"{stream_folder}/{name}")
            log = f"{stream_folder}/{name.removesuffix(_SNAPSHOTS)}"
            start = _last_snapshot(snapshots)
            for parent, prefix in ((log, f"{BATCH_ID}="), (snapshots.root, "before_")):
                batch_ids = folders.list_child_numbers(spark, parent, prefix)
                superseded += [
                    f"{parent}/{prefix}{batch_id}"
                    for batch_id in batch_ids
                    if batch_id < start
                ]
    return superseded


def _last_snapshot(snapshots: Store) -> int:
    """Return the first batch ID not covered by the latest complete snapshot, or 0 if there is no snapshot."""
    newest_first = reversed(
        folders.list_child_numbers(snapshots.spark, snapshots.root, "before_")
    )
    return next(
        (batch_id for batch_id in newest_first if snapshots.has(f"before_{batch_id}")),
        0,
    )


def _batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_ID}={batch_id}"
