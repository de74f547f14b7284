"""Ranking metrics for fleet segments defined by vehicle specifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators import metrics, scores
from wearcast.operators.slices import Slices


def quality_by_specification(
    risk_log: DataFrame, labels: DataFrame, specifications: DataFrame
) -> DataFrame:
    """Compute ranking metrics per ``spec_name`` and ``spec_value``.

    Each segment has ``n_vehicles``, ``n_scores``, ``base_rate``, ``mean_risk`` and ``pr_auc``.
    """
    segment_key = ["spec_name", "spec_value"]
    spec_columns = [name for name in specifications.columns if name != "vehicle_id"]
    valid_scores = scores.drop_missing_scores(risk_log)

    vehicles = labels.join(
        valid_scores.select("vehicle_id").distinct(), "vehicle_id", "left_semi"
    )
    enriched = vehicles.join(specifications, "vehicle_id", "left")
    sizes = (
        enriched.unpivot([], spec_columns, *segment_key)
        .groupBy(*segment_key)
        .agg(F.count("*").alias("n_vehicles"))
    )

    slices = Slices.plan(risk_log, ["vehicle_id"], ["readout_id"])
    labelled = slices.join(
        slices.assign(scores.deduplicate_scores(valid_scores)), labels
    )
    per_segment = slices.join(labelled, specifications, "left").unpivot(
        ["label", "risk"], spec_columns, *segment_key
    )
    segment_metrics = metrics.ranking_quality(
        metrics.count_by_risk(per_segment, by=segment_key), by=segment_key
    )

    # Struct equality is null-safe for fields, so segments with a null ``spec_value`` still match.
    join_key = F.struct(*segment_key)
    return (
        sizes.withColumn("_segment", join_key)
        .join(
            segment_metrics.withColumn("_segment", join_key).drop(*segment_key),
            "_segment",
        )
        .select(
            *segment_key, "n_vehicles", "n_scores", "base_rate", "mean_risk", "pr_auc"
        )
    )
