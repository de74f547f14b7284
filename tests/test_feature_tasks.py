"""Test partition sizing for feature generation, using synthetic readouts."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from wearcast.operators import slices
from wearcast.operators.features import feature_table
from wearcast.spec import SeriesSpec

SPEC = SeriesSpec("truck", "id", counters=("km",), histograms={"load": 2})


@pytest.mark.parametrize("longest_history", [10, 600])
def test_partition_count_scales_with_rows_without_changing_features(
    spark, monkeypatch, slice_rows, longest_history
):
    slice_rows(50)
    readouts_df = spark.range(4000, numPartitions=2).selectExpr(
        "id",
        f"if(id < {longest_history}, 0, id DIV 10) AS truck",
        "nullif(id % 9, 0) AS km",
        "id load_0",
        "7 load_1",
    )
    trucks_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS truck", "id % 2 AS label"
    )
    expected = rows(feature_table(readouts_df, SPEC, trucks_df))

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(slices, "_ROWS_PER_TASK", 200)
    features_df = feature_table(readouts_df, SPEC, trucks_df.hint("merge"))
    assert rows(features_df) == expected
    partition_sizes = (
        features_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("km_delta"))
        .collect()
    )
    assert len(partition_sizes) == 20 and max(row.n for row in partition_sizes) < 500
