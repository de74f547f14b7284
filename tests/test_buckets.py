"""Test file bucketing by vehicle, using synthetic rows."""

from pyspark.sql import functions as F

from tests.helpers import frame
from wearcast.streaming import buckets


def test_partition_size_stays_bounded_as_history_grows(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_ROWS_PER_TASK", 1000)
    for n_rows in (3000, 20_000):
        history_df = spark.range(n_rows, numPartitions=2).selectExpr(
            "id", "if(id % 2 = 0, 7, id) AS vehicle_id"
        )
        bucketed_pdf = frame(
            buckets.Buckets(4)
            .lay_out(history_df, counted=True)
            .withColumn("task", F.spark_partition_id())
        )
        partitions = bucketed_pdf.groupby("task")
        assert (
            sorted(bucketed_pdf.id) == list(range(n_rows))
            and partitions.size().max() < 1100
        )
        assert (
            partitions.bucket.nunique() == 1
        ).all() and partitions.vehicle_id.is_monotonic_increasing.all()
