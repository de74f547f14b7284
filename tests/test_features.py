"""Test imputation, trends and histogram shapes against hand-computed values, and check their physical plans."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import load, rows, create_df
from wearcast.operators import features, histograms, keys
from wearcast.plans import preparation
from wearcast.sources.store import Store
from wearcast.spec import FLEET, SeriesSpec

COUNTER = SeriesSpec("truck", "age", counters=("171_0",))
COUNTER_SCHEMA = "truck string, age int, `171_0` double"


def physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_fleet_spec_columns():
    assert (len(FLEET.sensors), len(FLEET.derived), len(FLEET.model_inputs)) == (
        105,
        62,
        165,
    )
    assert not {*FLEET.keys, *FLEET.length_proxies} & set(FLEET.model_inputs)


def test_imputes_counters_with_median_and_bins_with_zero(spark):
    spec = SeriesSpec("truck", "age", counters=("km",), histograms={"h": 1})
    values = [10.0, None, 20.0, 40.0, math.nan, 100.0]
    records = [(1, age, value, value) for age, value in enumerate(values)]
    readouts_df = create_df(spark, "truck int, age int, km double, h_0 double", records)
    imputed_rows = rows(features.impute_missing(readouts_df, spec), "age")
    assert [row[2:] for row in imputed_rows] == [
        (10, 10),
        (30, 0),
        (20, 20),
        (40, 40),
        (30, 0),
        (100, 100),
    ]


def test_rolling_stats_require_full_window_and_are_partitioned_by_vehicle(spark):
    long_history = [
        ("a", age, value)
        for age, value in enumerate([10.0, 20.0, 40.0, 40.0, 50.0, 80.0], 1)
    ]
    readouts_df = create_df(
        spark, COUNTER_SCHEMA, [("b", 7, 1.0), *reversed(long_history), ("b", 8, 3.0)]
    )
    derived_features = [
        row[3:] for row in rows(features.feature_table(readouts_df, COUNTER), "age")
    ]
    assert derived_features == [
        (6, 3.5, None, None, None),
        (6, 3.5, None, None, 10),
        (6, 3.5, None, None, 20),
        (6, 3.5, None, None, 0),
        (6, 3.5, 32, pytest.approx(16.431677), 10),
        (6, 3.5, 46, pytest.approx(21.908902), 30),
        (2, 7.5, None, None, None),
        (2, 7.5, None, None, 2),
    ]


def test_spike_outside_window_does_not_affect_rolling_std(spark):
    values = [4294967295.0, 0.1, 0.1, 0.1, 0.1, 0.1]
    readouts_df = create_df(
        spark, COUNTER_SCHEMA, [("a", age, value) for age, value in enumerate(values)]
    )
    assert (
        features.add_raw_trends(readouts_df, COUNTER)
        .where("age = 5")
        .first()["171_0_rolling_std"]
        == 0
    )


def test_histogram_shapes(spark):
    cases = {
        (1.0, 1.0, 1.0, 1.0): (1.5, math.log(4), 0),
        (1.0, 3.0, 3.0, 1.0): (1.5, 1.255482, 1),
        (0.0, None, 8.0, math.nan): (2, 8.289306e-11, 2),
        (0.0, 0.0, 0.0, 0.0): (0, 1.105241e-10, 0),
    }
    schema = "truck int, age int, h_0 double, h_1 double, h_2 double, h_3 double"
    readouts_df = create_df(
        spark, schema, [(1, age, *bins) for age, bins in enumerate(cases)]
    )
    shapes = rows(
        histograms.shapes(readouts_df, SeriesSpec("truck", "age", histograms={"h": 4})),
        "age",
    )
    assert [row[2:] for row in shapes] == [
        pytest.approx(shape, rel=1e-6, abs=0) for shape in cases.values()
    ]


def test_bin_shares_follow_numeric_bin_order(spark):
    spec = SeriesSpec("truck", "age", histograms={"h": 12})
    schema = ", ".join(f"{name} int" for name in ["truck", "age", *sorted(spec.bins)])
    bin_counts = [{"h_2": 1, "h_10": 3}.get(name) for name in sorted(spec.bins)]
    readouts_df = create_df(spark, schema, [(1, 1, *bin_counts), (1, 2, *[0] * 12)])
    assert [
        row[2] for row in rows(histograms.compute_bin_shares(readouts_df, spec))
    ] == [[0, 0, 0.25, *[0] * 7, 0.75, 0], [0] * 12]


def test_export_is_globally_sorted_in_filename_order(
    spark, small_fleet, slice_rows, tmp_path
):
    slice_rows(500)
    preparation.ordered_series_export(spark, small_fleet, tmp_path)
    files = sorted(
        Path(Store(spark, tmp_path).folder("ordered_readouts")).rglob("*.parquet")
    )
    parts = [pq.ParquetFile(file).read() for file in files]
    expected_pdf = (
        load(small_fleet, "readouts")
        .to_pandas()
        .sort_values(["vehicle_id", "time_step", "readout_id"])
    )
    assert len(files) > 10
    assert set(parts[0].column_names) >= set(expected_pdf.columns)
    assert [
        row_id for part in parts for row_id in part["readout_id"].to_pylist()
    ] == expected_pdf.readout_id.tolist()


def test_feature_table_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_fleet, capsys
):
    plan = physical_plan(preparation.build_feature_table(spark, small_fleet), capsys)
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_long_history_features_and_label_join_share_readouts_shuffle(
    spark, small_fleet, slice_rows, capsys
):
    slice_rows(200)
    readouts_df = spark.read.parquet(f"{small_fleet}/readouts.parquet")
    labels_df = spark.read.parquet(f"{small_fleet}/outcomes.parquet").hint("merge")
    plan = physical_plan(
        features.feature_table(readouts_df, entities=labels_df).drop(
            *FLEET.length_proxies
        ),
        capsys,
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_fleet, capsys):
    pruned_df = (
        preparation.build_feature_table(spark, small_fleet)
        .where(F.col("vehicle_id") == 7)
        .select("s100_0_delta")
    )
    plan = physical_plan(pruned_df, capsys)
    assert "EqualTo(vehicle_id,7)" in plan
    assert (
        "ReadSchema: struct<readout_id:bigint,vehicle_id:bigint,time_step:double,s100_0:double>"
        in plan
    )


def test_subset_semi_join_runs_before_packing_and_shuffling_readouts(
    spark, small_fleet, capsys
):
    readouts_df = spark.read.parquet(f"{small_fleet}/readouts.parquet")
    holdout_df = spark.read.parquet(f"{small_fleet}/holdout_vehicles.parquet").hint(
        "merge"
    )
    plan_lines = physical_plan(
        features.subset_features(readouts_df, holdout_df), capsys
    ).splitlines()
    packing_index = next(
        i for i, line in enumerate(plan_lines) if "AS _s167_bins" in line
    )
    assert (
        "BroadcastHashJoin" in plan_lines[packing_index + 1]
        and "LeftSemi" in plan_lines[packing_index + 1]
    )

    filtered_df = keys.prefilter_by_keys(readouts_df, holdout_df, "vehicle_id")
    assert rows(filtered_df.select("readout_id")) == rows(
        readouts_df.join(holdout_df, "vehicle_id").select("readout_id")
    )
