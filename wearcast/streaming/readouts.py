"""Live tables over the readout feed, which may contain duplicates, late messages and corrections."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import name_array
from wearcast.functions.missing import is_missing_sql
from wearcast.functions.risk import risk_band
from wearcast.operators import features
from wearcast.operators.keys import (
    MESSAGE_PRECEDENCE,
    READOUT_KEY,
    latest_per_key,
    merge_messages,
    prefilter_by_keys,
)
from wearcast.operators.series import Series
from wearcast.operators.slices import salted_join
from wearcast.sources.shared import checkpointed
from wearcast.sources.store import Store
from wearcast.spec import FLEET, MERGED, trend_columns
from wearcast.streaming.buckets import BUCKET, Buckets
from wearcast.streaming.changelog import BATCH_ID, ChangeLog
from wearcast.streaming.live import LiveTable, deduplicate_stream

_MESSAGE_FIELDS = "vehicle_id bigint, time_step double, message_id bigint"


def missing_monitor(
    feed: DataFrame, folder: str, late_after_hours: int = 24
) -> LiveTable:
    """Count distinct messages, late messages and missing values per sent date and sensor."""
    missing_flags_sql = ", ".join(
        is_missing_sql(feed.schema[sensor]) for sensor in FLEET.sensors
    )
    message_flags = feed.selectExpr(
        "message_id",
        "date(sent_at) AS sent_date",
        f"received_at > sent_at + INTERVAL {late_after_hours} HOURS AS is_late",
        f"array({missing_flags_sql}) AS is_missing",
    )
    aggs = ", ".join(
        f"count_if(get(is_missing, {index}))" for index in range(len(FLEET.sensors))
    )
    sensor_stats = (
        deduplicate_stream(message_flags, "message_id")
        .groupBy("sent_date")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("is_late").alias("n_late"),
            F.expr(f"array({aggs}) AS gaps"),
        )
        .select(
            "sent_date",
            "n_messages",
            "n_late",
            F.posexplode("gaps").alias("pos", "n_missing"),
        )
        .select(
            "sent_date",
            name_array(FLEET.sensors)[F.col("pos")].alias("column_name"),
            "n_messages",
            "n_late",
            "n_missing",
            F.expr("n_missing / n_messages AS missing_share"),
        )
    )
    log = ChangeLog(
        feed.sparkSession,
        f"{folder}/daily_gaps",
        sensor_stats.schema,
        ["sent_date", "column_name"],
    )
    return LiveTable(folder, sensor_stats, log.append, log.current)


def counter_trends(feed: DataFrame, folder: str) -> LiveTable:
    """Compute trend features for the raw counters per vehicle and time step.

    Each micro-batch writes only the rows whose window contains one of its messages. To compute them, it sorts each
    affected vehicle's messages from the earliest affected time step onward, plus the lookback rows the window needs.
    """
    spark, spec = feed.sparkSession, MERGED
    buckets = Buckets.of_folder(spark, folder)
    updates = feed.select(*READOUT_KEY, *MESSAGE_PRECEDENCE, *spec.counters)
    message_log = _message_log(updates, folder, buckets)
    trend_fields = ", ".join(f"{name} double" for name in trend_columns(spec.counters))
    trend_log = ChangeLog(
        spark, f"{folder}/trends", f"{_MESSAGE_FIELDS}, {trend_fields}", READOUT_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        appended = message_log.append(
            latest_per_key(batch, READOUT_KEY, MESSAGE_PRECEDENCE), batch_id
        )
        affected = appended.groupBy("vehicle_id").agg(
            F.min("time_step").alias("touched_from")
        )
        latest = message_log.latest(
            _filter_to_vehicles(
                message_log.changes(among=buckets.holding(affected)), affected
            )
        )
        lookback = features.get_latest_readouts(
            latest.where("time_step < touched_from"), spec.window - 1, spec
        ).drop("recency")
        window_input = checkpointed(
            latest.where("time_step >= touched_from").unionByName(lookback)
        )
        series = (
            Series.of(window_input, spec)
            .with_trends(spec.counters)
            .with_rolling(revised_by=f"max({BATCH_ID})")
        )
        trend_log.append(
            series.frame().where(F.col("revised_by") == batch_id), batch_id
        )

    return LiveTable(folder, updates, process_batch, trend_log.current)


def scores(
    feed: DataFrame,
    history: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    folder: str,
) -> LiveTable:
    """Compute risk and band per vehicle and time step in the feed, using ``history`` readouts and a model's ``score``.

    A message can change its vehicle's medians and therefore any earlier score. Each micro-batch rescores all feed rows
    of the affected vehicles, reading only their buckets, and upserts the new or changed scores.
    """
    spark = feed.sparkSession
    buckets = Buckets.of_folder(spark, folder)
    updates = feed.drop("received_at")
    message_log = _message_log(updates, folder, buckets)
    schema = f"{_MESSAGE_FIELDS}, risk double, band string"
    score_log = ChangeLog(
        spark, f"{folder}/scores", schema, READOUT_KEY, buckets=buckets
    )
    bucketed_history = _bucketed_copy(history, folder, buckets)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        appended = message_log.append(
            latest_per_key(batch, READOUT_KEY, MESSAGE_PRECEDENCE), batch_id
        )
        affected = appended.select("vehicle_id").distinct()
        predicate = buckets.holding(affected)
        # Prefilter false positives are harmless: unaffected vehicles match no messages, so they produce no output.
        base = prefilter_by_keys(
            bucketed_history.where(predicate), affected, "vehicle_id"
        ).drop(BUCKET)
        merged = checkpointed(
            merge_messages(
                base,
                _filter_to_vehicles(message_log.changes(among=predicate), affected),
            )
        )
        feed_features = features.features_where(
            merged, "message_id IS NOT NULL", MERGED
        )
        new_scores = checkpointed(
            score(feed_features).select(*READOUT_KEY, "message_id", "risk")
        )
        existing = score_log.latest(
            _filter_to_vehicles(
                score_log.changes(before=batch_id, among=predicate), affected
            )
        )
        changed = new_scores.join(existing, new_scores.columns, "left_anti")
        score_log.append(changed.withColumn("band", risk_band(F.col("risk"))), batch_id)

    return LiveTable(folder, updates, process_batch, score_log.current)


def _bucketed_copy(history: DataFrame, folder: str, buckets: Buckets) -> DataFrame:
    """Return a copy of ``history`` bucketed by vehicle, rebuilt only if its input file list or row count changes."""
    store = Store(history.sparkSession, folder)
    fingerprint = repr((sorted(history.inputFiles()), history.count()))
    table = f"history_{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    if not store.has(table):
        store.write(
            table, buckets.lay_out(history, counted=True), partition_by=[BUCKET]
        )
    return store.spark.read.schema(f"{history.schema.toDDL()}, {BUCKET} int").parquet(
        store.folder(table)
    )


def _message_log(messages: DataFrame, folder: str, buckets: Buckets) -> ChangeLog:
    """Create a change log that prefers each message's first delivery, so duplicates do not trigger updates."""
    precedence = [*MESSAGE_PRECEDENCE, -F.col(BATCH_ID)]
    return ChangeLog(
        messages.sparkSession,
        f"{folder}/messages",
        messages.schema,
        READOUT_KEY,
        precedence,
        buckets,
    )


def _filter_to_vehicles(messages: DataFrame, vehicles: DataFrame) -> DataFrame:
    return salted_join(messages, vehicles, "vehicle_id", ["message_id"])
