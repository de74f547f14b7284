"""Kaplan-Meier estimates of how long vehicles run without a repair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.slices import running_totals
from wearcast.sources.shared import checkpointed


def kaplan_meier(studies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``survival`` and the at-risk, repaired and censored counts per group and ``time_step``.

    Each distinct ``study_length`` is a ``time_step``; studies without a length are excluded. A study with ``label`` 0
    is right-censored: its vehicle is at risk until the study ends and is not counted afterwards.
    """
    event_counts = checkpointed(
        studies.where("study_length IS NOT NULL")
        .groupBy(*by, F.col("study_length").alias("time_step"))
        .agg(
            F.expr("count_if(label = 1) AS n_repaired"),
            F.expr("count_if(label = 0) AS n_censored"),
        )
        .withColumn("_descending", -F.col("time_step"))
    )
    at_risk = running_totals(
        event_counts,
        by,
        ["_descending"],
        {"n_at_risk": (F.sum, F.expr("n_repaired + n_censored"))},
    )
    # Decimal sums are exact, so rounding cannot make the curve increase. Only a group's last factor can be 0.
    log_factor = F.expr(
        "CAST(if(n_repaired < n_at_risk, log1p(-n_repaired / n_at_risk), 0) AS DECIMAL(26, 22))"
    )
    curve = running_totals(
        checkpointed(at_risk), by, ["time_step"], {"_log_survival": (F.sum, log_factor)}
    )
    survival = F.expr("if(n_repaired < n_at_risk, exp(_log_survival), 0D) AS survival")
    return curve.select(
        *by, "time_step", "n_at_risk", "n_repaired", "n_censored", survival
    )
