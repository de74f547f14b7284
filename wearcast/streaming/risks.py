"""Live tables over the risk score log, which may contain duplicate or late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.clock import week_start
from wearcast.functions.risk import ratio_or_zero
from wearcast.operators import alarms, reports
from wearcast.operators.scores import drop_missing_scores
from wearcast.operators.slices import salted_join
from wearcast.streaming.buckets import Buckets
from wearcast.streaming.changelog import ChangeLog
from wearcast.streaming.live import LiveTable, deduplicate_stream

ALARM_THRESHOLD = 0.7

# SQL expressions for the confusion matrix cells, given a vehicle's label and its alarm and non-alarm score counts.
_CONFUSION = {
    "tp": "n_alarms * label",
    "fp": "n_alarms * (1 - label)",
    "fn": "n_quiet * label",
    "tn": "n_quiet * (1 - label)",
}


def vehicle_risk(risk_log: DataFrame, folder: str) -> LiveTable:
    """Aggregate scores per vehicle: count, mean, maximum, risk at the latest time step, and risk band."""
    latest_risk = F.expr("max(struct(time_step, readout_id, risk)).risk AS latest_risk")
    vehicle_stats = reports.vehicle_risk(
        _deduplicate_scores(risk_log), extra=[latest_risk]
    )
    log = ChangeLog(
        risk_log.sparkSession,
        f"{folder}/vehicles",
        vehicle_stats.schema,
        ["vehicle_id"],
    )
    return LiveTable(folder, vehicle_stats, log.append, log.current)


def alarm_precision(
    risk_log: DataFrame,
    labels: DataFrame,
    folder: str,
    threshold: float = ALARM_THRESHOLD,
) -> LiveTable:
    """Compute the confusion matrix, precision and recall of alarms against static ``labels`` per scoring week.

    Each micro-batch is pre-aggregated by vehicle and week to avoid join skew from vehicles with many scores.
    """
    schema = "week_start date, tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double"
    metrics_log = ChangeLog(
        risk_log.sparkSession, f"{folder}/weeks", schema, ["week_start"]
    )
    is_alarm = F.col("risk") >= threshold
    metric_columns = {
        "precision": ratio_or_zero(F.col("tp"), F.expr("tp + fp")),
        "recall": ratio_or_zero(F.col("tp"), F.expr("tp + fn")),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = (
            batch.groupBy("vehicle_id", week_start("scored_at").alias("week_start"))
            .agg(
                F.count_if(is_alarm).alias("n_alarms"),
                F.count_if(~is_alarm).alias("n_quiet"),
            )
            .join(labels, "vehicle_id")
            .selectExpr(
                "week_start",
                "true AS is_touched",
                *(f"{expr} AS {cell}" for cell, expr in _CONFUSION.items()),
            )
        )
        previous_totals = metrics_log.latest(metrics_log.changes(before=batch_id))
        totals = (
            batch_counts.unionByName(previous_totals, allowMissingColumns=True)
            .groupBy("week_start")
            .agg(
                F.bool_or("is_touched").alias("is_touched"),
                *(F.sum(cell).alias(cell) for cell in _CONFUSION),
            )
        )
        metrics_log.append(
            totals.where("is_touched").withColumns(metric_columns), batch_id
        )

    return LiveTable(
        folder, _deduplicate_scores(risk_log), process_batch, metrics_log.current
    )


def alarm_episodes(
    risk_log: DataFrame,
    folder: str,
    threshold: float = ALARM_THRESHOLD,
    gap_days: int = 14,
) -> LiveTable:
    """Sessionize each vehicle's alarms into one row per episode, with at most ``gap_days`` between consecutive alarms.

    A late alarm can merge two episodes, so all episodes of an affected vehicle are upserted as a single row. Its size
    is bounded by the time range, since episodes are more than ``gap_days`` apart.
    """
    spark = risk_log.sparkSession
    updates = alarms.aggregate_bursts(
        _deduplicate_scores(risk_log.where(F.col("risk") >= threshold)), gap_days
    )
    buckets = Buckets.of_folder(spark, folder)
    burst_log = ChangeLog(
        spark,
        f"{folder}/bursts",
        updates.schema,
        ["vehicle_id", "block"],
        buckets=buckets,
    )
    episode_type = "struct<started_at timestamp_ntz, ended_at timestamp_ntz, n_alarms bigint, max_risk double>"
    log = ChangeLog(
        spark,
        f"{folder}/episodes",
        f"vehicle_id bigint, episodes array<{episode_type}>",
        ["vehicle_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected = burst_log.append(batch, batch_id).select("vehicle_id").distinct()
        burst_changes = burst_log.changes(among=buckets.holding(affected)).join(
            affected, "vehicle_id", "left_semi"
        )
        episodes = alarms.sessionize_bursts(burst_log.latest(burst_changes), gap_days)
        episodes_agg = F.expr(
            "collect_list(struct(started_at, ended_at, n_alarms, max_risk)) AS episodes"
        )
        log.append(episodes.groupBy("vehicle_id").agg(episodes_agg), batch_id)

    return LiveTable(
        folder,
        updates,
        process_batch,
        lambda: log.current().select("vehicle_id", F.inline("episodes")),
    )


def alarm_repair_match(
    risk_log: DataFrame,
    workshop_reports: DataFrame,
    folder: str,
    threshold: float = ALARM_THRESHOLD,
    lookback_days: int = 90,
) -> LiveTable:
    """Match each repair report to its vehicle's alarms in the preceding ``lookback_days``, in any arrival order.

    Both streams are stored in a single event log. Each micro-batch recomputes the matches it may affect: for each of
    its vehicles, repairs from the batch's earliest event to one lookback period after its latest.
    """
    spark = risk_log.sparkSession
    updates = alarms.union_events(
        drop_missing_scores(risk_log).where(F.col("risk") >= threshold),
        workshop_reports.where("vehicle_id IS NOT NULL AND in_study_repair = 1"),
    )
    event_log = ChangeLog(
        spark, f"{folder}/events", updates.schema, ["is_repair", "id"]
    )
    schema = (
        "update_id bigint, vehicle_id bigint, reported_at timestamp_ntz, "
        "n_alarms bigint, first_alarm_at timestamp_ntz, max_risk double"
    )
    match_log = ChangeLog(spark, f"{folder}/matches", schema, ["update_id"])
    lookback = f"INTERVAL {lookback_days} DAYS"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        appended = event_log.append(batch.distinct(), batch_id)
        affected = appended.groupBy("vehicle_id").agg(
            F.min("at").alias("earliest"), F.max("at").alias("latest")
        )
        # A batch-wide lower bound on event time lets the scan skip files of older events.
        recent = event_log.changes().where(
            F.col("at") >= appended.selectExpr(f"min(at) - {lookback}").scalar()
        )
        events_in_range = salted_join(recent, affected, "vehicle_id", ["id"]).where(
            f"at BETWEEN if(is_repair, earliest, earliest - {lookback}) AND latest + {lookback}"
        )
        match_log.append(
            alarms.alarms_before_repairs(
                event_log.latest(events_in_range), lookback_days
            ),
            batch_id,
        )

    return LiveTable(folder, updates, process_batch, match_log.current)


def _deduplicate_scores(risk_log: DataFrame) -> DataFrame:
    scores = drop_missing_scores(risk_log).select(
        "readout_id", "vehicle_id", "time_step", "scored_at", "risk"
    )
    return deduplicate_stream(scores, "readout_id")
