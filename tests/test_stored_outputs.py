"""Tests for persisted job outputs and rerun behavior."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_tables_equal, frame, load, run_sql
from wearcast.operators import splits
from wearcast.plans import datasets, preparation, preparation_sql, quality
from wearcast.sources.store import Store
from wearcast.spec import FLEET


def test_completeness_gate_writes_only_complete_batches(spark, tiny_fleet, tmp_path):
    feed = load(tiny_fleet, "readout_feed").to_pandas()
    store = Store(spark, tmp_path / "out")
    complete = feed.fillna(dict.fromkeys(FLEET.counters, 1.0))

    pq.write_table(
        pa.table(complete.assign(s100_0=float("nan"))),
        tmp_path / "readout_feed.parquet",
    )
    check_results = frame(quality.completeness_gate(spark, tmp_path, store.root))
    assert check_results.column_name[~check_results.passed].tolist() == ["s100_0"]
    assert not store.has("clean_delivery")

    pq.write_table(pa.table(complete), tmp_path / "readout_feed.parquet")
    assert frame(quality.completeness_gate(spark, tmp_path, store.root)).passed.all()
    clean_batch = frame(store.read("clean_delivery"))
    assert sorted(clean_batch.message_id) == sorted(
        set(feed.message_id)
    ) and clean_batch.notna().all(axis=None)


def test_upsert_outcomes_is_order_independent_and_idempotent(
    spark, small_fleet, tmp_path
):
    newest_first = load(small_fleet, "outcome_updates").sort_by(
        [("reported_at", "descending")]
    )
    pq.write_table(load(small_fleet, "outcomes"), tmp_path / "outcomes.parquet")
    for batch in (newest_first[:60], newest_first[60:], newest_first[40:]):
        pq.write_table(batch, tmp_path / "outcome_updates.parquet")
        merged = preparation.upsert_outcomes(spark, tmp_path, tmp_path / "out")
    assert_tables_equal(merged, run_sql(preparation_sql.MERGED_OUTCOMES, small_fleet))

    updates = newest_first.to_pandas()
    invalid_ids = updates.update_id[
        updates.vehicle_id.isna() | ~updates.in_study_repair.isin([0, 1])
    ]
    assert sorted(
        frame(Store(spark, tmp_path / "out").read("quarantined_reports")).update_id
    ) == sorted(set(invalid_ids))


def test_upsert_readouts_is_order_independent_and_idempotent(
    spark, small_fleet, tmp_path
):
    newest_first = load(small_fleet, "readout_feed").sort_by(
        [("sent_at", "descending")]
    )
    pq.write_table(load(small_fleet, "readouts"), tmp_path / "readouts.parquet")
    for batch in (newest_first[:400], newest_first[400:], newest_first[300:]):
        pq.write_table(batch, tmp_path / "readout_feed.parquet")
        merged = preparation.upsert_readouts(spark, tmp_path, tmp_path / "out")
    assert_tables_equal(merged, run_sql(preparation_sql.MERGED_READOUTS, small_fleet))


def test_stored_holdout_vehicles_match_test_split(spark, tiny_fleet, tmp_path):
    datasets.write_split_datasets(spark, tiny_fleet, tmp_path)
    store = Store(spark, tmp_path)
    test_partition = spark.read.parquet(f"{store.folder('datasets')}/split=test")
    assert test_partition.columns == [
        "readout_id",
        "vehicle_id",
        "label",
        "weight",
        *FLEET.model_inputs,
    ]
    selected = splits.join_vehicles(
        store.read("datasets"), store.read("holdout_vehicles")
    )
    assert_tables_equal(
        selected.select(*test_partition.columns), test_partition.toArrow()
    )
