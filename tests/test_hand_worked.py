"""Test jobs against hand-computed results on small synthetic fleets."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.helpers import rows
from wearcast.plans import (
    datasets,
    evaluation,
    explanation,
    preparation,
    quality,
    reporting,
)

OUTCOME_COLUMNS = "vehicle_id in_study_repair length_of_study_time_step"
SCORE_COLUMNS = "readout_id vehicle_id time_step risk"


@pytest.fixture
def given(tiny_fleet, tmp_path):
    """Provide a function that writes a table, with nulls in omitted columns, and returns the fleet directory."""

    def write_table(name: str, columns: str, *records: tuple) -> str:
        row_dicts = [
            dict(zip(columns.split(), record, strict=True)) for record in records
        ]
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(f"{tiny_fleet}/{name}.parquet")
        )
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), tmp_path / f"{name}.parquet"
        )
        return str(tmp_path)

    return write_table


def risk(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def approx_rows(*expected: tuple) -> list:
    return [approx(record) for record in expected]


@pytest.fixture
def stumps(given) -> str:
    """Write three decision stumps with equal leaf cover, so each adds its leaf value to its feature's attribution.

    The readouts' attributions to (s100_0, s100_0_delta, s171_0) are (-1, -0.5, -2), (1, 0.5, -2) and (1, -0.5, 2).
    """
    nodes = []
    for i, (feature, value) in enumerate(
        {"s100_0": 1.0, "s100_0_delta": 0.5, "s171_0": 2.0}.items()
    ):
        nodes.append(
            (f"{i}", i, 0, False, feature, 5.0, True, f"{i}l", f"{i}r", 0.0, 2.0)
        )
        for side, sign in (("l", -1), ("r", 1)):
            nodes.append(
                (f"{i}{side}", i, 1, True, "", 0.0, False, "", "", sign * value, 1.0)
            )
    columns = "node_id tree_no node_depth is_leaf feature threshold missing_left left_id right_id leaf_value cover"
    given("model_nodes", columns, *nodes)
    given("holdout_vehicles", "vehicle_id", (1,), (2,))
    given("outcomes", OUTCOME_COLUMNS, (1, 0, 9), (2, 1, 9))
    readouts = [(7, 1, 1, 0, 0), (5, 1, 2, 9, 0), (6, 2, 1, 6, 9)]
    return given("readouts", "readout_id vehicle_id time_step s100_0 s171_0", *readouts)


@pytest.fixture
def twenty(given) -> str:
    """Write a fleet in which vehicles 0 to 9 are healthy and 10 to 19 are repaired at age 50.

    The validation set is vehicles 7, 8, 17 and 18; the test set is 9 and 19.
    Validation risks are 0.1 and 0.3 (healthy) versus 0.5 and 0.9 (repaired), giving a threshold of 0.5.
    """
    given("outcomes", OUTCOME_COLUMNS, *((i, i // 10, 50) for i in range(20)))
    initial_risks = {7: 0.1, 8: 0.3, 17: 0.5, 18: 0.9, 9: 0.75, 19: 0.25}
    later_scores = [
        (20, 19, 30, 0.5),
        (20, 19, 30, 0.5),
        (21, 19, 50, 0.75),
        (22, 19, 51, 1.0),
        (23, 19, 20, math.nan),
    ]
    return given(
        "risk_log",
        SCORE_COLUMNS,
        *((i, i, 10, initial_risks.get(i, 0.0)) for i in range(20)),
        *later_scores,
    )


def test_top_missing_columns(spark, given, tiny_fleet):
    columns = pq.read_schema(f"{tiny_fleet}/readouts.parquet").names
    row_overrides = [
        {"s397_2": None, "s100_0": math.nan},
        {"s397_2": None, "s397_10": None},
        {"vehicle_id": 2, "s397_10": None},
    ]
    fleet_dir = given(
        "readouts",
        " ".join(columns),
        *(
            [overrides.get(column, 1) for column in columns]
            for overrides in row_overrides
        ),
    )
    expected = [("s397_10", 1, 2, 2), ("s397_2", 2, 2, 1), ("s100_0", 3, 1, 1)]
    assert rows(quality.top_missing_columns(spark, fleet_dir), "rank") == expected


def test_vehicle_coverage_audit(spark, given):
    given("readouts", "vehicle_id", (1,), (1,), (2,), (3,))
    given("outcomes", OUTCOME_COLUMNS, (1, 1, 5), (2, 0, 5), (4, 1, None))
    fleet_dir = given("specifications", "vehicle_id", (1,), (2,), (5,))
    assert rows(quality.vehicle_coverage_audit(spark, fleet_dir)) == [
        (False, False, True, 1, 0, 0),
        (False, True, False, 1, 0, 1),
        (True, False, False, 1, 1, 0),
        (True, True, True, 2, 3, 1),
    ]


def test_describe_named_columns(spark, tiny_fleet):
    column_info_df = quality.describe_named_columns(
        spark, tiny_fleet, ("vehicle_id", "SPEC_1", "spec_0", "spec_0")
    )
    assert rows(column_info_df) == [
        ("outcomes", "vehicle_id", 1, "bigint"),
        ("readouts", "vehicle_id", 2, "bigint"),
        ("specifications", "spec_0", 2, "string"),
        ("specifications", "vehicle_id", 1, "bigint"),
    ]
    assert quality.describe_named_columns(spark, tiny_fleet).count() == 108 + 3 + 9


def test_counter_drop_audit(spark, given):
    readouts = [
        (1, 1, 1, 9),
        (2, 1, 2, math.nan),
        (4, 1, 3, 4),
        (3, 1, 3, 5),
        (5, 1, 4, 4),
        (6, 2, 5, 0),
    ]
    fleet_dir = given("readouts", "readout_id vehicle_id time_step s100_0", *readouts)
    drops = rows(quality.counter_drop_audit(spark, fleet_dir))
    assert drops == [(3, 1, 3, "s100_0", 5, 9, 1), (4, 1, 3, "s100_0", 4, 5, 3)]


def test_fleet_histogram_profile(spark, given):
    given("outcomes", OUTCOME_COLUMNS, (1, 0, 9), (2, 0, 9), (3, 0, 9))
    readouts = [
        (1, 1, 2, 1, 3),
        (2, 1, 1, 9, 0),
        (3, 2, 1, 50, 50),
        (4, 3, 1, 0, None),
        (5, 4, 1, 7, 0),
    ]
    fleet_dir = given(
        "readouts", "readout_id vehicle_id time_step s167_0 s167_1", *readouts
    )
    populated_bins = [(0, 2, 0.375, 1), (1, 2, 0.625, 1)]
    empty_bins = [(bin_no, 2, 0, 0) for bin_no in range(2, 10)]
    assert rows(preparation.fleet_histogram_profile(spark, fleet_dir)) == [
        (0, "s167", *bin_stats) for bin_stats in populated_bins + empty_bins
    ]


def test_event_series_trends(spark, given):
    events = [
        (i, 1, datetime(2024, 1, i), value)
        for i, value in enumerate([1, math.inf, 7, 4], 1)
    ]
    fleet_dir = given(
        "events",
        "event_id user_id ts value",
        *events,
        (9, None, datetime(2024, 1, 1), 5),
        (8, 1, None, 99),
    )
    assert rows(preparation.event_series_trends(spark, fleet_dir)) == approx_rows(
        (1, 0, 1, 1, None, None, None, 4),
        (1, 1, 2, 4, None, None, 3, 4),
        (1, 2, 3, 7, 4, 3, 3, 4),
        (1, 3, 4, 4, 5, math.sqrt(3), -3, 4),
    )


def test_leak_proxy_screen(spark, given):
    given("outcomes", OUTCOME_COLUMNS, (1, 0, 30), (2, 1, 10))
    readouts = [(1, 1, 1, 1, 5), (2, 1, 2, 3, 5), (3, 2, 3, 2, 5)]
    fleet_dir = given(
        "readouts", "readout_id vehicle_id time_step s100_0 s171_0", *readouts
    )
    stats_by_feature = {
        row[0]: row[1:] for row in rows(datasets.leak_proxy_screen(spark, fleet_dir))
    }
    assert [
        stats_by_feature[name]
        for name in ("readout_count", "time_step", "s100_0", "s171_0", "s100_0_delta")
    ] == approx_rows(
        (False, 3, -1, 1),
        (False, 3, math.sqrt(0.75), -math.sqrt(0.75)),
        (True, 3, 0, 0),
        (True, 3, None, None),
        (True, 1, None, None),
    )


def test_repair_survival_curves(spark, given):
    given(
        "outcomes",
        OUTCOME_COLUMNS,
        (1, 1, 10),
        (2, 0, 10),
        (3, 0, 20),
        (4, 1, 30),
        (5, 1, 40),
        (6, 1, math.nan),
    )
    curves_df = datasets.repair_survival_curves(
        spark, given("specifications", "vehicle_id spec_0", (1, "a"), (3, "a"))
    )
    assert rows(curves_df.where("spec_value IS NOT NULL")) == approx_rows(
        ("all", "all", 10, 5, 1, 1, 0.8),
        ("all", "all", 20, 3, 0, 1, 0.8),
        ("all", "all", 30, 2, 1, 0, 0.4),
        ("all", "all", 40, 1, 1, 0, 0),
        ("spec_0", "a", 10, 2, 1, 0, 0.5),
        ("spec_0", "a", 20, 1, 0, 1, 0.5),
    )


def test_input_drift_report(spark, given):
    given("outcomes", OUTCOME_COLUMNS, (1, 0, 99))
    given(
        "readouts",
        "readout_id vehicle_id time_step s100_0",
        *((i, 1, i, i) for i in range(20)),
    )
    fleet_dir = given(
        "readout_feed",
        "message_id vehicle_id time_step s100_0",
        (1, 2, 1, 1),
        (2, 2, 2, 500),
    )
    report = {
        row[0]: row[1:] for row in rows(datasets.input_drift_report(spark, fleet_dir))
    }
    # The feed is split evenly between the bottom and top baseline deciles; the other eight are empty.
    psi = 2 * 0.4 * math.log(5) + 8 * 0.0999 * math.log(1000)
    assert [report["s100_0"], report["s171_0"]] == approx_rows(
        (20, 2, psi, True), (0, 0, 0, False)
    )
    assert (
        rows(datasets.input_drift_report(spark, given("readout_feed", "message_id")))
        == []
    )


def test_attribution_direction(spark, stumps):
    assert rows(
        explanation.attribution_direction(spark, stumps).where("mean_shap != 0")
    ) == approx_rows(
        ("s100_0", "high", 2, 1, 1, 1),
        ("s100_0", "low", 1, -1, -1, -1),
        ("s100_0_delta", "low", 1, 0.5, 0.5, 0.5),
        ("s100_0_delta", "missing", 2, -0.5, -0.5, -0.5),
        ("s171_0", "high", 1, 2, 2, 2),
        ("s171_0", "low", 2, -2, -2, -2),
    )


def test_attribution_by_sensor(spark, stumps):
    ranked_sensors = rows(explanation.attribution_by_sensor(spark, stumps), "rank")
    assert ranked_sensors[:3] == approx_rows(
        ("s171", 1, 4, -2 / 3, 2),
        ("s100", 2, 4, 0.5 / 3, 3.5 / 3),
        ("s158", 3, 16, 0, 0),
    )


def test_inspection_queue_reasons(spark, stumps):
    healthy_mean_risk = (risk(-3.5) + risk(-0.5)) / 2
    assert rows(
        explanation.inspection_queue_reasons(spark, stumps), "queue_rank", "reason_no"
    )[:4] == approx_rows(
        (2, 1, 1, risk(2.5), "s171_0", 2),
        (2, 2, 1, risk(2.5), "s100_0", 1),
        (2, 3, 1, risk(2.5), "s100_0_rolling_mean", 0),
        (1, 1, 2, healthy_mean_risk, "s100_0", 0),
    )


def test_metrics_by_specification(spark, given):
    given(
        "outcomes",
        OUTCOME_COLUMNS,
        (1, 1, 9),
        (2, 0, 9),
        (3, 0, 9),
        (4, 0, 9),
        (5, 1, 9),
    )
    given(
        "specifications", "vehicle_id spec_0", (1, "a"), (2, "a"), (3, "A"), (4, None)
    )
    risks = [(1, 0.9), (1, 0.2), (2, 0.4), (3, 0.3), (4, 0.6), (5, 0.6)]
    fleet_dir = given(
        "risk_log",
        SCORE_COLUMNS,
        *((i, vehicle_id, i, value) for i, (vehicle_id, value) in enumerate(risks)),
    )
    assert rows(
        evaluation.metrics_by_specification(spark, fleet_dir).where(
            "spec_name = 'spec_0'"
        )
    ) == approx_rows(
        ("spec_0", None, 2, 2, 0.5, 0.6, 0.5),
        ("spec_0", "A", 1, 1, 0, 0.3, 0),
        ("spec_0", "a", 2, 3, 2 / 3, 0.5, 5 / 6),
    )


def test_vehicle_level_metrics(spark, twenty):
    # In the test set, mean risk is 0.75 for the healthy vehicle and 0.625 for the repaired one.
    assert rows(evaluation.vehicle_level_metrics(spark, twenty)) == [
        (0.5, 2, 1, 2, 0.5, 1, 0.5, 0.5)
    ]


def test_alarm_lead_times(spark, twenty):
    with_alarms = [(17, 50, 1, 10, 40), (18, 50, 1, 10, 40), (19, 50, 2, 30, 20)]
    without_alarms = [(vehicle_id, 50, 0, None, None) for vehicle_id in range(10, 17)]
    assert (
        rows(evaluation.alarm_lead_times(spark, twenty)) == without_alarms + with_alarms
    )


def test_risk_calibration(spark, twenty):
    assert rows(
        evaluation.risk_calibration(spark, twenty).where("bin_no NOT IN (1, 2, 3)")
    ) == approx_rows(
        (0, 14, 14, 0, 0.5), (5, 2, 2, 0.5, 1), (7, 2, 2, 0.75, 0.5), (9, 2, 2, 0.95, 1)
    )


def test_inspection_gain_curve(spark, twenty):
    # The top vehicles by descending mean risk are 18, 9, 19, 17 and 8.
    curve = rows(reporting.inspection_gain_curve(spark, twenty))
    assert [curve[percent - 1] for percent in (5, 6, 20, 100)] == approx_rows(
        (5, 1, 1, 0.1, 100, 2),
        (6, 2, 1, 0.1, 50, 1),
        (20, 4, 3, 0.3, 75, 1.5),
        (100, 20, 10, 1, 50, 1),
    )


def test_compare_model_bands(spark, given):
    given("outcomes", OUTCOME_COLUMNS, (1, 1, 9), (2, 0, 9), (3, 0, 9))
    scores = [
        (1, 1, 0.7, 0.8),
        (2, 1, 0.0, None),
        (3, 2, 0.25, 1.0),
        (4, 2, 0.75, 0.5),
        (5, 3, 0.4, 0.1),
        (6, 4, 1, 1),
    ]
    fleet_dir = given("risk_log", "readout_id vehicle_id risk candidate_risk", *scores)
    transitions = rows(reporting.compare_model_bands(spark, fleet_dir))
    assert [row for row in transitions if row[2]] == [
        ("low", "low", 1, 0, 0),
        ("medium", "high", 2, 1, 0.5),
    ]
    assert [row[2:] for row in transitions if not row[2]] == [(0, 0, None)] * 7


def test_highest_risk_readout(spark, given):
    given("outcomes", OUTCOME_COLUMNS, (1, 1, 9), (2, 0, 9))
    scores = [
        (1, 2, 1, 0.9),
        (2, 1, 7, 0.9),
        (4, 1, 3, 0.9),
        (4, 1, 3, 0.9),
        (5, 1, 1, math.nan),
        (6, 3, 1, 1.0),
    ]
    assert rows(
        reporting.highest_risk_readout(spark, given("risk_log", SCORE_COLUMNS, *scores))
    ) == [(4, 1, 3, 0.9, 1, 3)]
