"""Tests that splitting groups into slices mitigates data skew without changing results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, frame, create_df
from wearcast.operators import features, slices
from wearcast.operators.medians import long_history_medians
from wearcast.operators.past_medians import kth_smallest, past_medians
from wearcast.operators.slices import SLICE, Slices, running_totals, salted_join
from wearcast.spec import SeriesSpec

N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: key 0 and the null key each hold a third of the rows, and half of all rows share one time value."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 + 1 END AS key",
        "concat('depot \"', key) AS name",
        "if(id % 2 = 0, 50.5D, pmod(hash(id), 1000) / 7D) AS time",
        "if(id % 11 = 0 OR time < 20, NULL, double(pmod(hash(id, 1), 1000))) AS value",
    )


@pytest.mark.parametrize("group", [[], ["key"], ["name", "key"]], ids=str)
@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_match_window_aggregation(
    skewed, slice_rows, group, include_current
):
    slice_rows(100)
    totals = {
        "total": (F.sum, F.col("value")),
        "low": (F.min, F.col("value")),
        "high": (F.max, F.col("value")),
    }
    frame_end = 0 if include_current else -1
    window = (
        Window.partitionBy(*group)
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    expected = skewed.withColumns(
        {name: agg_fn(column).over(window) for name, (agg_fn, column) in totals.items()}
    )
    assert_tables_equal(
        running_totals(skewed, group, ["time", "id"], totals, include_current),
        expected.toArrow(),
    )


@pytest.mark.parametrize("group", [[], ["key"], ["name"]], ids=str)
def test_slice_size_is_at_most_twice_target(skewed, slice_rows, group):
    slice_rows(200)
    sizes = (
        Slices.plan(skewed, group, ["time", "id"])
        .assign(skewed)
        .groupBy(*group, SLICE)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] <= 400


def test_overlap_duplicates_only_rows_just_before_slice_boundaries(skewed, slice_rows):
    slice_rows(200)
    plan = Slices.plan(skewed, ["key"], ["time", "id"], lead_in=4)
    assert (
        4 * len(plan.cuts)
        <= plan.assign_with_lead_in(skewed).count() - N_ROWS
        <= N_ROWS / 10
    )


def test_slice_size_increases_to_respect_max_cuts(skewed, slice_rows, monkeypatch):
    slice_rows(10)
    monkeypatch.setattr(slices, "MAX_CUTS", 8)
    assert 0 < len(Slices.plan(skewed, ["key"], ["id"]).cuts) <= 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, slice_rows, how):
    slice_rows(100)
    lookup = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS extra")
    joined = salted_join(skewed, lookup, "key", ["id"], how)
    assert_tables_equal(joined, skewed.join(lookup, "key", how).toArrow())


@pytest.mark.parametrize("window", [2, 5, 70])
def test_trends_across_slice_boundaries_match_pandas(skewed, slice_rows, window):
    slice_rows(50)
    spec = SeriesSpec("key", "time", ("id",), counters=("value",), window=window)
    readouts = skewed.dropna(subset=["key"])
    actual = frame(features.feature_table(readouts, spec)).set_index("id").sort_index()

    ordered = frame(readouts).sort_values(["time", "id"]).set_index("id")
    imputed = ordered.value.fillna(
        ordered.groupby("key").value.transform("median")
    ).groupby(ordered.key)
    expected = {
        "value_rolling_mean": imputed.rolling(window).mean().droplevel(0),
        "value_rolling_std": imputed.rolling(window)
        .apply(lambda values: np.std(values, ddof=1), raw=True)
        .droplevel(0),
        "value_delta": imputed.diff(),
        "readout_count": imputed.transform("size"),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values.sort_index(), atol=1e-9, err_msg=name
        )


def _make_edge_case_series() -> dict[int, np.ndarray]:
    rng, n = np.random.default_rng(3), 900
    ascending = np.arange(n, dtype=float)
    series = [
        ascending,
        -ascending,
        np.full(n, 7.0),
        np.where(ascending < n / 2, 0, 1e9),
        ascending * (-1) ** ascending,
        1e9 + rng.random(n - 1) * 1e-3,
        rng.integers(0, 3, n).astype(float),
        np.where(
            (ascending < 300) | (abs(ascending - 600) < 150), np.nan, rng.normal(size=n)
        ),
        np.full(n, np.nan),
        np.array([np.nan, 4.0, np.nan, 1.0, np.nan]),
    ]
    return {
        key: np.where(rng.random(len(values)) < 0.2, np.nan, values)
        for key, values in enumerate(series)
    }


@pytest.fixture(scope="module")
def awkward(spark):
    records = [
        (key, time, value)
        for key, values in _make_edge_case_series().items()
        for time, value in enumerate(values)
    ]
    return create_df(
        spark, "key bigint, time bigint, value double", records
    ).repartition(4)


def test_long_history_medians_are_exact(awkward):
    medians = long_history_medians(
        awkward, "key", ["value"], awkward.count()
    ).selectExpr("key", "_medians[0]")
    assert (
        dict(medians.collect())
        == frame(awkward).groupby("key").value.median().dropna().to_dict()
    )


@pytest.mark.parametrize("n_rows", [40, 100_000])
def test_past_medians_match_expanding_median(awkward, slice_rows, n_rows):
    slice_rows(n_rows)
    actual = frame(
        past_medians(awkward, SeriesSpec("key", "time", counters=("value",)))
    ).sort_values(["key", "time"])
    for key, values in _make_edge_case_series().items():
        values = pd.Series(values)
        actual_group = actual[actual.key == key]
        is_missing = values.isna()
        assert (
            actual_group.n_earlier.tolist()
            == values.notna().cumsum()[is_missing].tolist()
        )
        np.testing.assert_array_equal(
            actual_group.past_median, values.expanding().median()[is_missing]
        )
        np.testing.assert_array_equal(
            actual_group.history_median, values.expanding().median().iloc[-1]
        )


@given(st.lists(st.integers(-5, 40), min_size=1, max_size=12))
def test_kth_smallest_of_every_range(values):
    ranges = [
        (start, end, k)
        for end in range(len(values) + 1)
        for start in range(end)
        for k in range(end - start)
    ]
    actual = kth_smallest(np.array(values, dtype=float), *np.array(ranges).T)
    assert actual.tolist() == [sorted(values[start:end])[k] for start, end, k in ranges]
