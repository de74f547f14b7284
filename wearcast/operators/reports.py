"""Reporting tables for fleet managers: vehicle risk, risk bands, inspection queues, timelines and summaries."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.aggregates import bounded_mean
from wearcast.functions.risk import BAND_THRESHOLDS, BANDS, risk_band
from wearcast.operators.ranking import top_n
from wearcast.operators.slices import add_row_number, running_totals
from wearcast.sources.shared import checkpointed
from wearcast.sources.tables import small_table

QUEUE_LENGTH = 40


def vehicle_risk(
    scores: DataFrame,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
    thresholds: tuple[float, float] = BAND_THRESHOLDS,
) -> DataFrame:
    """Aggregate scores per vehicle into ``n_scores``, ``mean_risk``, ``max_risk`` and the ``band`` of the mean risk.

    ``by`` lists vehicle-level columns to keep, and ``extra`` adds aggregate expressions. Supports streaming input.
    """
    return scores.groupBy("vehicle_id", *by).agg(
        F.count("*").alias("n_scores"),
        bounded_mean("risk").alias("mean_risk"),
        F.max("risk").alias("max_risk"),
        *extra,
        risk_band(bounded_mean("risk"), thresholds).alias("band"),
    )


def failures_by_band(
    vehicles: DataFrame, band_columns: Sequence[str] = ("band",)
) -> DataFrame:
    """Compute ``n_vehicles``, ``n_failed`` and ``failure_rate`` for every band combination, including empty ones."""
    combinations = itertools.product(BANDS, repeat=len(band_columns))
    grid = small_table(
        vehicles.sparkSession,
        combinations,
        ", ".join(f"{name} string" for name in band_columns),
    )
    counts = vehicles.groupBy(*band_columns).agg(
        F.count("*").alias("n_vehicles"), F.sum("label").alias("n_failed")
    )
    filled_counts = grid.join(counts, list(band_columns), "left").fillna(0)
    return filled_counts.withColumn(
        "failure_rate", F.try_divide("n_failed", "n_vehicles")
    )


def band_summary(vehicles: DataFrame) -> DataFrame:
    """Return the three ``failures_by_band`` rows with ``pct``, the percentage of vehicles in each band."""
    pct = "try_divide(100 * n_vehicles, sum(n_vehicles) OVER ()) AS pct"
    return failures_by_band(vehicles).selectExpr(
        "band", "n_vehicles", pct, "n_failed", "failure_rate"
    )


def inspection_queue(vehicles: DataFrame, length: int = QUEUE_LENGTH) -> DataFrame:
    """Return the vehicles with the highest mean risk, with a one-based ``rank`` and the risk as a percentage."""
    queue = top_n(vehicles, length, [F.desc("mean_risk"), "vehicle_id"])
    return queue.selectExpr(
        "vehicle_id", "rank", "mean_risk", "100 * mean_risk AS risk_pct", "label"
    )


def riskiest_readout(scores: DataFrame, by: str = "risk") -> DataFrame:
    """Return the row with the highest ``by`` value, breaking ties by ascending vehicle, time step and readout ID."""
    return scores.orderBy(F.desc(by), "vehicle_id", "time_step", "readout_id").limit(1)


def timeline_cohort(
    vehicles: DataFrame, size: int = 18, max_failed: int = 6
) -> DataFrame:
    """Select one vehicle per chart ``slot``: the highest-risk failed vehicles, then healthy ones across risk levels.

    Healthy vehicles are sampled at even intervals in descending ``max_risk`` order, and repeat if there are too few.
    ``vehicles`` is read several times, so it should be persisted or checkpointed.
    """
    vehicles = vehicles.selectExpr(
        "vehicle_id", "label", "max_risk", "-max_risk AS _descending"
    )
    label_counts = dict(vehicles.groupBy("label").count().collect())
    n_failed = min(max_failed, size, label_counts.get(1, 0))
    selections = [(1, rank) for rank in range(n_failed)]
    selections += [
        (0, rank)
        for rank in evenly_spaced_indices(size - n_failed, label_counts.get(0, 0))
    ]
    slot_rows = [(slot, *selection) for slot, selection in enumerate(selections, 1)]
    slots = small_table(
        vehicles.sparkSession, slot_rows, "slot int, label int, place bigint"
    )
    ranked = add_row_number(vehicles, ["label"], ["_descending", "vehicle_id"], "place")
    return ranked.join(F.broadcast(slots), ["label", "place"]).select(
        "slot", "vehicle_id", "label", "max_risk"
    )


def evenly_spaced_indices(n_indices: int, n_available: int) -> list[int]:
    """Return ``n_indices`` evenly spaced indices from 0 to ``n_available - 1`` inclusive, rounded down."""
    if n_available == 0 or n_indices < 2:
        return [0] * min(n_indices, n_available)
    step = (n_available - 1) / (n_indices - 1)
    return [*(math.floor(i * step) for i in range(n_indices - 1)), n_available - 1]


def filter_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter ``df`` to the vehicles in a ``timeline_cohort`` and attach their ``label``.

    The cohort has a small, fixed size, so it is safe to broadcast.
    """
    return df.drop("label").join(
        F.broadcast(cohort.select("vehicle_id", "label").distinct()), "vehicle_id"
    )


def vehicle_report(
    vehicles: DataFrame, queue: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Add each vehicle's ``queue_rank`` (null if not queued) and ``in_timeline`` flag.

    The queue and cohort have small, fixed sizes, so they are safe to broadcast.
    """
    ranks = queue.selectExpr("vehicle_id", "rank AS queue_rank")
    flags = cohort.selectExpr("vehicle_id", "true AS in_timeline").distinct()
    enriched = vehicles.join(F.broadcast(ranks), "vehicle_id", "left").join(
        F.broadcast(flags), "vehicle_id", "left"
    )
    return enriched.fillna({"in_timeline": False})


def risk_timelines(scores: DataFrame) -> DataFrame:
    """Return labelled scores as percentages, with a zero-based ``readout_no`` in time order per vehicle."""
    points = checkpointed(
        scores.selectExpr(
            "vehicle_id", "readout_id", "time_step", "100 * risk AS risk_pct", "label"
        )
    )
    timelines = add_row_number(
        points, ["vehicle_id"], ["time_step", "readout_id"], "readout_no"
    )
    return timelines.select(
        "vehicle_id", "readout_no", "readout_id", "time_step", "risk_pct", "label"
    )


def gain_curve(vehicles: DataFrame) -> DataFrame:
    """Compute cumulative gains: the failures found by inspecting the top 1, 2, ... 100 percent of vehicles by risk.

    Each inspection budget is rounded up to a whole number of vehicles.
    """
    ranking_input = checkpointed(
        vehicles.selectExpr("-mean_risk AS _descending", "vehicle_id", "label")
    )
    n_vehicles, n_failed = ranking_input.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    budgets = small_table(
        vehicles.sparkSession,
        [(pct, (pct * n_vehicles + 99) // 100) for pct in range(1, 101)],
        "budget_pct int, n_inspected bigint",
    )
    aggregations = {
        "n_inspected": (F.sum, F.lit(1)),
        "n_found": (F.sum, F.col("label")),
    }
    recall = F.try_divide("n_found", F.lit(n_failed))
    return (
        running_totals(ranking_input, [], ["_descending", "vehicle_id"], aggregations)
        .join(F.broadcast(budgets), "n_inspected")
        .select(
            "budget_pct",
            "n_inspected",
            "n_found",
            recall.alias("caught_share"),
            F.expr("100 * n_found / n_inspected AS failures_per_100"),
            (recall / F.try_divide("n_inspected", F.lit(n_vehicles))).alias("lift"),
        )
    )


def inspection_value(metrics: DataFrame) -> DataFrame:
    """Compute failures found per 100 ``random`` and per 100 alarm-``guided`` inspections from a metrics record."""
    rates = metrics.selectExpr(
        "base_rate",
        "stack(2, 'random', base_rate, 'guided', precision) AS (strategy, rate)",
    )
    return rates.selectExpr(
        "strategy",
        "100 * rate AS failures_per_100",
        "try_divide(rate, base_rate) AS lift",
    )


def metrics_card(metrics: DataFrame) -> DataFrame:
    """Summarise a metrics record as four KPIs for non-technical readers, using half-even rounding."""
    return metrics.selectExpr(
        "int(bround(100 * recall)) AS caught_per_100",
        "bround(try_divide(precision, base_rate), 1) AS inspection_lift",
        "bround(try_divide(pr_auc, base_rate), 1) AS ranking_lift",
        "int(bround(100 * precision)) AS true_alarm_pct",
    )
