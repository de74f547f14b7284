"""Hash bucketing by vehicle, so that lookups can use partition pruning instead of a full table scan."""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import quote
from wearcast.sources import folders

BUCKET = "bucket"
# Up to this many vehicles, also filter by ID so that predicate pushdown can skip Parquet pages within a bucket.
_MAX_NAMED_VEHICLES = 1000
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Buckets:
    """A layout that hash-partitions rows into ``n`` directories by ``vehicle_id`` and sorts each file by vehicle."""

    n: int

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "Buckets":
        """Load or create a stream's layout. The bucket count is derived from shuffle partitions once, then fixed."""
        if stored_counts := folders.list_child_numbers(spark, folder, "_buckets_"):
            return cls(stored_counts[0])
        n_buckets = 2 * math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions")))
        folders.create_marker(spark, f"{folder}/_buckets_{n_buckets}")
        return cls(n_buckets)

    def lay_out(self, rows: DataFrame, counted: bool = False) -> DataFrame:
        """Add the ``BUCKET`` column, then repartition and sort for a partitioned write, splitting large buckets.

        By default Spark splits by compressed size, which is a poor estimate of sort memory. With ``counted``, an
        extra pass splits by row count instead, so tasks and files grow in number rather than size as the table grows.
        """
        bucketed = rows.withColumn(BUCKET, self._bucket)
        if counted:
            row_counts = dict(bucketed.groupBy(BUCKET).count().collect())
            split_counts = [
                math.ceil(row_counts.get(bucket, 1) / _ROWS_PER_TASK)
                for bucket in range(self.n)
            ]
            partition_offset = F.lit([0, *itertools.accumulate(split_counts)])[
                F.col(BUCKET)
            ]
            split_index = F.pmod(
                F.hash(*map(quote, rows.columns)), F.lit(split_counts)[F.col(BUCKET)]
            )
            repartitioned = bucketed.repartitionById(
                sum(split_counts), partition_offset + split_index
            )
        else:
            repartitioned = bucketed.hint("rebalance", BUCKET)
        return repartitioned.sortWithinPartitions(BUCKET, "vehicle_id")

    def holding(self, vehicles: DataFrame) -> Column:
        """Return a pruning predicate for the distinct ``vehicles``. It may also match other vehicles' rows."""
        rows = (
            vehicles.select("vehicle_id", self._bucket)
            .limit(_MAX_NAMED_VEHICLES + 1)
            .collect()
        )
        if len(rows) <= _MAX_NAMED_VEHICLES:
            return F.col(BUCKET).isin({row[1] for row in rows}) & F.col(
                "vehicle_id"
            ).isin({row[0] for row in rows})
        return F.col(BUCKET).isin(
            {row[0] for row in vehicles.select(self._bucket).distinct().collect()}
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.hash(F.col("vehicle_id").cast("long")), F.lit(self.n))
