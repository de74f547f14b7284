"""Sessionize alarms into episodes and aggregate the alarms preceding each repair.

Alarms must be deduplicated rows with ``readout_id``, ``vehicle_id``, ``scored_at`` and ``risk``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.clock import MICROS_PER_DAY, to_micros
from wearcast.operators.slices import running_totals
from wearcast.sources.shared import checkpointed


def aggregate_bursts(alarms: DataFrame, gap_days: int) -> DataFrame:
    """Aggregate each vehicle's alarms per tumbling window (``block``) of ``gap_days``. Supports streaming input.

    Alarms in the same block always belong to one episode, and a vehicle has few blocks regardless of its alarm volume.
    """
    timestamped_df = alarms.withColumn("_at", to_micros("scored_at"))
    return timestamped_df.groupBy(
        "vehicle_id", F.expr(f"_at DIV {gap_days * MICROS_PER_DAY} AS block")
    ).agg(
        F.min("scored_at").alias("started_at"),
        F.max("scored_at").alias("ended_at"),
        F.count("*").alias("n_alarms"),
        F.max("risk").alias("max_risk"),
    )


def sessionize_bursts(alarm_bursts: DataFrame, gap_days: int) -> DataFrame:
    """Merge the output of ``aggregate_bursts`` into episodes. A gap of more than ``gap_days`` starts a new episode."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("block")
    is_new_episode = F.col("started_at") > F.lag("ended_at").over(
        vehicle_window
    ) + F.expr(f"INTERVAL {gap_days} DAYS")
    return (
        alarm_bursts.withColumn("_after_gap", is_new_episode)
        .withColumn("_episode_no", F.count_if("_after_gap").over(vehicle_window))
        .groupBy("vehicle_id", "_episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_alarms").alias("n_alarms"),
            F.max("max_risk").alias("max_risk"),
        )
        .drop("_episode_no")
    )


def union_events(alarms: DataFrame, repairs: DataFrame) -> DataFrame:
    """Union batch or streaming alarms and repairs as ``is_repair``, ``id``, ``vehicle_id``, ``at`` and ``risk``."""
    alarm_events = alarms.selectExpr(
        "false AS is_repair",
        "readout_id AS id",
        "vehicle_id",
        "scored_at AS at",
        "risk",
    )
    repair_events = repairs.selectExpr(
        "true AS is_repair", "update_id AS id", "vehicle_id", "reported_at AS at"
    )
    return alarm_events.unionByName(repair_events, allowMissingColumns=True)


def alarms_before_repairs(events: DataFrame, lookback_days: int) -> DataFrame:
    """Compute ``n_alarms``, ``first_alarm_at`` and ``max_risk`` over each repair's lookback window.

    ``events`` must be deduplicated. Both window bounds are inclusive. To avoid a range join between alarms and repairs,
    time is bucketed into blocks as long as the lookback. A repair's window is then a prefix of its own block plus a
    suffix of the previous one, so it can be computed from forward and backward running aggregates within each block.
    """
    lookback_micros = lookback_days * MICROS_PER_DAY
    scans_df = (
        events.withColumn("_to", to_micros("at"))
        .withColumn("_from", F.expr(f"if(is_repair, _to - {lookback_micros}, _to)"))
        .selectExpr(
            *("is_repair", "id", "vehicle_id", "at", "risk"),
            f"stack(2, 'forward', _to DIV {lookback_micros}, _to, 'backward', _from DIV {lookback_micros}, -_from) AS (scan, block, place)",
        )
    )
    aggregations = {
        "n_alarms": (F.sum, F.expr("if(is_repair, 0, 1)")),
        "first_alarm_at": (F.min, F.expr("if(is_repair, NULL, at)")),
        "max_risk": (F.max, F.col("risk")),
    }
    return (
        running_totals(
            checkpointed(scans_df),
            ["vehicle_id", "scan", "block"],
            ["place", "is_repair", "id"],
            aggregations,
        )
        .where("is_repair")
        .groupBy(
            F.col("id").alias("update_id"),
            "vehicle_id",
            F.col("at").alias("reported_at"),
        )
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
    )
