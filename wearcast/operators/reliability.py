"""Risk score calibration and bootstrap confidence intervals for alarm metrics."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger counts have probability below 1e-9 under Poisson(1).
_MAX_POISSON_COUNT = 12


def calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute predicted ``mean_risk`` and observed ``failure_rate`` per non-empty, equal-width risk bin."""
    bin_no = F.expr(f"int(least(floor(risk * {n_bins}), {n_bins - 1})) AS bin_no")
    return scores.groupBy(bin_no).agg(
        F.count("*").alias("n_scores"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("failure_rate"),
    )


def bootstrap_alarm_intervals(
    scores: DataFrame,
    threshold: float | None,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``estimate`` and bootstrap confidence interval (``low``, ``high``) per ``metric`` at ``threshold``.

    Resampling is done by vehicle because a vehicle's readouts share one label. The Poisson bootstrap needs no
    coordination between tasks. Resamples in which a metric is undefined are excluded from that metric's interval.
    """
    is_alarm = F.col("risk") >= F.lit(threshold).cast("double")
    vehicle_counts = (
        scores.where(is_alarm.isNotNull())
        .groupBy("vehicle_id", "label")
        .agg(F.count("*").alias("n"), F.count_if(is_alarm).alias("n_alarms"))
    )
    # Resample 0 is the original data.
    weight = F.when(F.col("resample") == 0, 1).otherwise(
        _poisson(F.xxhash64(F.lit(seed), "resample", "vehicle_id"))
    )
    resample_metrics = (
        vehicle_counts.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn("draws", weight)
        .groupBy("resample")
        .agg(
            F.expr(
                "try_divide(sum(draws * n_alarms * label), sum(draws * n_alarms)) AS precision"
            ),
            F.expr(
                "try_divide(sum(draws * n_alarms * label), sum(draws * n * label)) AS recall"
            ),
            F.expr("try_divide(sum(draws * n * label), sum(draws * n)) AS base_rate"),
        )
        .withColumn("inspection_lift", F.try_divide("precision", "base_rate"))
    )
    bootstrap_value = F.expr("if(resample > 0, value, NULL)")
    return (
        resample_metrics.unpivot("resample", None, "metric", "value")
        .groupBy("metric")
        .agg(
            F.expr("max(if(resample = 0, value, NULL)) AS estimate"),
            F.percentile(bootstrap_value, (1 - confidence) / 2).alias("low"),
            F.percentile(bootstrap_value, (1 + confidence) / 2).alias("high"),
        )
    )


def _poisson(hash_value: Column) -> Column:
    """Map a uniform 64-bit ``hash_value`` to a Poisson(1) sample using the inverse CDF."""
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    return sum(
        (hash_value > int((probability - 0.5) * 2**64)).cast("int")
        for probability in cdf
    )
