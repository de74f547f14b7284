"""Incremental streaming jobs. Each processes the files added since its last run with the same ``out_dir``, then stops.

To run a job continuously, build the same table with ``wearcast.streaming`` and call its ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import splits
from wearcast.plans.inputs import ActiveModel
from wearcast.sources.store import Store
from wearcast.sources.tables import read_table, stream_table
from wearcast.streaming import readouts, risks
from wearcast.streaming.risks import ALARM_THRESHOLD


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the readout feed for sensor outages and late messages, by sent date and sensor."""
    feed = stream_table(spark, data_dir, "readout_feed")
    return readouts.missing_monitor(
        feed, _stream_folder(spark, out_dir, "missing_monitor")
    ).catch_up()


def stream_counter_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the feed's rolling counter features, recomputing them when late or corrected readouts arrive."""
    feed = stream_table(spark, data_dir, "readout_feed")
    return readouts.counter_trends(
        feed, _stream_folder(spark, out_dir, "counter_trends")
    ).catch_up()


def stream_score_readouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming readouts with the saved model, using each vehicle's stored history for imputation and trends."""
    feed = stream_table(spark, data_dir, "readout_feed")
    history = read_table(spark, data_dir, "readouts")
    active_model = ActiveModel(spark, data_dir, model_dir)
    return readouts.scores(
        feed, history, active_model.score, _stream_folder(spark, out_dir, "scores")
    ).catch_up()


def stream_vehicle_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each vehicle's mean risk, latest risk and risk band as scores arrive."""
    risk_log = stream_table(spark, data_dir, "risk_log")
    return risks.vehicle_risk(
        risk_log, _stream_folder(spark, out_dir, "vehicle_risk")
    ).catch_up()


def stream_alarm_precision(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = ALARM_THRESHOLD,
) -> DataFrame:
    """Track weekly alarm precision and recall against known outcomes to detect degradation of the active model."""
    risk_log = stream_table(spark, data_dir, "risk_log")
    labels = splits.get_labels(read_table(spark, data_dir, "outcomes"))
    return risks.alarm_precision(
        risk_log, labels, _stream_folder(spark, out_dir, "alarm_precision"), threshold
    ).catch_up()


def stream_alarm_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = ALARM_THRESHOLD,
) -> DataFrame:
    """Sessionise each vehicle's alarms with a 14-day inactivity gap, so that a workshop gets one case per episode."""
    risk_log = stream_table(spark, data_dir, "risk_log")
    return risks.alarm_episodes(
        risk_log, _stream_folder(spark, out_dir, "alarm_episodes"), threshold
    ).catch_up()


def stream_alarm_repair_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = ALARM_THRESHOLD,
) -> DataFrame:
    """Join incoming repair reports to alarms from the preceding 90 days to identify which breakdowns were predicted."""
    risk_log = stream_table(spark, data_dir, "risk_log")
    outcome_updates = stream_table(spark, data_dir, "outcome_updates")
    return risks.alarm_repair_match(
        risk_log,
        outcome_updates,
        _stream_folder(spark, out_dir, "repair_match"),
        threshold,
    ).catch_up()


def _stream_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{Store(spark, out_dir).root}/live_{name}"
