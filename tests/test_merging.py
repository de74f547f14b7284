"""Test upserting synthetic messages into stored readouts."""

from tests.helpers import rows
from wearcast.operators import keys


def test_only_rows_with_duplicate_keys_are_ranked(spark, monkeypatch):
    ranking_inputs = []
    original_latest_per_key = keys.latest_per_key
    monkeypatch.setattr(
        keys,
        "latest_per_key",
        lambda df, *args: ranking_inputs.append(df)
        or original_latest_per_key(df, *args),
    )
    stored_df = spark.range(500, numPartitions=2).selectExpr(
        "id AS readout_id", "id % 499 AS vehicle_id", "0D time_step"
    )
    message_df = spark.sql(
        "SELECT 9L message_id, 7 vehicle_id, -0.0D time_step, now() sent_at, now() received_at"
    )
    merged_df = keys.merge_messages(stored_df, message_df.union(message_df)).select(
        "vehicle_id", "readout_id", "message_id"
    )
    expected_latest = {0: (0, 499, None), 7: (7, None, 9)}
    assert rows(merged_df) == [expected_latest.get(i, (i, i, None)) for i in range(499)]
    assert ranking_inputs[0].count() == 5
