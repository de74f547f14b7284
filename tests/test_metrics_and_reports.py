"""Tests for splits, metrics and reports against hand-computed results."""

import numpy as np
import pytest

from tests.helpers import rows, create_df
from wearcast.operators import metrics, reports, splits

SCORES_SCHEMA = "risk double, label int"


@pytest.fixture(scope="module")
def six_scores(spark):
    return metrics.count_by_risk(
        create_df(
            spark,
            SCORES_SCHEMA,
            [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.1, 0)],
        )
    )


def test_higher_miss_cost_lowers_min_cost_threshold(six_scores):
    # With a miss cost of 2, thresholds 0.9, 0.8 and 0.4 tie: each reduces the total cost by 1.
    assert [
        metrics.min_cost_threshold(six_scores, 1, miss_cost) for miss_cost in (1, 2, 10)
    ] == [None, 0.9, 0.4]
    costs = metrics.policy_costs(
        six_scores, {"high": 0.8, "low": 0.4, "none": None}, 1, 10
    )
    assert rows(costs) == [
        ("high", 0.8, 3, 1, 13),
        ("low", 0.4, 5, 0, 5),
        ("none", None, 0, 3, 30),
    ]


def test_split_assignment_does_not_restart_per_label(spark):
    vehicles = create_df(
        spark,
        "vehicle_id bigint, label int",
        [(i, int(i in (5, 12))) for i in range(1, 21)],
    )
    vehicle_splits = splits.assign_splits(vehicles)
    assert [row[0] for row in rows(splits.in_split(vehicle_splits, "validation"))] == [
        5,
        9,
        10,
        20,
    ]
    assert [row[0] for row in rows(splits.in_split(vehicle_splits, "test"))] == [11, 12]


def test_class_balance_includes_empty_splits(spark):
    vehicles = create_df(
        spark, "vehicle_id bigint, label int, split string", [(1, 0, "train")]
    )
    assert rows(
        splits.class_balance(
            create_df(spark, "vehicle_id bigint", [(1,), (1,)]), vehicles
        )
    ) == [
        ("test", 0, 0, 0, 0, None, None, None),
        ("train", 1, 0, 2, 0, 0.0, 1.0, None),
        ("validation", 0, 0, 0, 0, None, None, None),
    ]


def test_pr_curve_groups_tied_scores(six_scores):
    assert rows(metrics.pr_curve(six_scores), "tp", "fp") == [
        (0.9, 1, 0, 1, 1 / 3),
        (0.8, 2, 1, 2 / 3, 2 / 3),
        (0.6, 2, 2, 1 / 2, 2 / 3),
        (0.4, 3, 2, 3 / 5, 1),
        (0.1, 3, 3, 1 / 2, 1),
    ]


def test_average_precision_and_best_threshold(six_scores):
    assert metrics.ranking_quality(six_scores).first().pr_auc == pytest.approx(
        (1 + 2 / 3 + 3 / 5) / 3
    )
    assert metrics.tune_threshold(six_scores) == 0.4


def test_class_report(six_scores):
    report = {
        name: values
        for name, *values in metrics.class_report(six_scores, 0.4).collect()
    }
    assert report["0"] == pytest.approx([1, 1 / 3, 1 / 2, 3])
    assert report["1"] == pytest.approx([3 / 5, 1, 3 / 4, 3])
    assert report["accuracy"] == [None, None, pytest.approx(2 / 3), 6]
    assert report["macro avg"] == pytest.approx([0.8, 2 / 3, 0.625, 6])


def test_no_positives_yields_zero_metrics_and_lowest_threshold(spark):
    risk_counts = metrics.count_by_risk(
        create_df(spark, SCORES_SCHEMA, [(0.2, 0), (0.7, 0)])
    )
    quality = metrics.alarm_quality(risk_counts, 0.9)
    assert metrics.tune_threshold(risk_counts) == 0.2
    assert rows(quality.select("precision", "recall", "pr_auc", "base_rate")) == [
        (0, 0, 0, 0)
    ]
    assert rows(reports.metrics_card(quality)) == [(0, None, None, 0)]
    assert ("1", 0, 0, 0, 0) in rows(metrics.class_report(risk_counts, 0.9))


def test_metrics_are_empty_without_scores_or_threshold(spark, six_scores):
    empty_counts = metrics.count_by_risk(create_df(spark, SCORES_SCHEMA, []))
    assert metrics.tune_threshold(empty_counts) is None
    for risk_counts, threshold in [(empty_counts, 0.5), (six_scores, None)]:
        assert metrics.alarm_quality(risk_counts, threshold).isEmpty()
        assert metrics.class_report(risk_counts, threshold).isEmpty()


def test_band_summary_uses_inclusive_upper_bounds_and_includes_empty_bands(spark):
    scores = create_df(
        spark,
        f"vehicle_id int, {SCORES_SCHEMA}",
        [*[(1, 0.4, 0)] * 3, (2, 0.7, 1), (3, 0.41, 0), (4, 0.0, 0)],
    )
    assert rows(reports.band_summary(reports.vehicle_risk(scores, by=["label"]))) == [
        ("high", 0, 0, 0, None),
        ("low", 2, 50, 0, 0),
        ("medium", 2, 50, 1, 0.5),
    ]


def test_metrics_card_rounds_half_to_even(spark):
    schema = "recall double, precision double, pr_auc double, base_rate double"
    quality = create_df(spark, schema, [(0.125, 0.375, 0.625, 0.5)])
    assert rows(reports.metrics_card(quality)) == [(12, 0.8, 1.2, 38)]


def test_evenly_spaced_indices_match_linspace():
    for n_samples in range(1, 19):
        for n_available in range(1, 400):
            expected = np.linspace(0, n_available - 1, n_samples, dtype=int)
            assert (
                reports.evenly_spaced_indices(n_samples, n_available)
                == expected.tolist()
            )


@pytest.mark.parametrize(
    ("n_failed", "n_healthy", "picked"),
    [
        (2, 31, [100, 101, *range(0, 31, 2)]),
        (8, 3, [*range(100, 106), *[0] * 6, *[1] * 5, 2]),
        (3, 0, [100, 101, 102]),
        (0, 0, []),
    ],
)
def test_timeline_cohort(spark, n_failed, n_healthy, picked):
    records = [(100 + i, 1, 0.5) for i in range(n_failed)] + [
        (i, 0, 1 - i / 100) for i in range(n_healthy)
    ]
    cohort = reports.timeline_cohort(
        create_df(spark, "vehicle_id bigint, label int, max_risk double", records)
    )
    assert [row[:2] for row in rows(cohort)] == list(enumerate(picked, 1))


def test_gain_curve_is_empty_for_empty_input(spark):
    assert reports.gain_curve(
        create_df(spark, "vehicle_id bigint, label int, mean_risk double", [])
    ).isEmpty()
