"""Binary classification metrics. Input scores have a non-missing ``risk`` and a 0/1 ``label``.

Ranking metrics are derived from *risk counts*: the number of positives and negatives at each distinct risk. These are
computed once and can be filtered and reused across metrics. Tied scores are always grouped, with no interpolation.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wearcast.functions.risk import ratio_or_zero
from wearcast.operators.slices import running_totals
from wearcast.operators.splits import in_split
from wearcast.sources.shared import checkpointed

# Added to the F1 denominator during tuning so that a threshold with no true positives scores 0.
F1_EPSILON = 1e-9


def count_by_risk(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per ``by`` group and distinct ``risk``, and checkpoint the result."""
    counts = scores.groupBy(*by, "risk").agg(
        F.expr("sum(label) AS positives"), F.expr("sum(1 - label) AS negatives")
    )
    return checkpointed(counts)


def add_cumulative_counts(risk_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative ``tp``, ``fp`` and ``precision``, treating each risk as an inclusive alarm threshold."""
    aggregations = {
        "tp": (F.sum, F.col("positives")),
        "fp": (F.sum, F.col("negatives")),
    }
    cumulative = running_totals(
        risk_counts.withColumn("_descending", -F.col("risk")),
        by,
        ["_descending"],
        aggregations,
    )
    return cumulative.drop("_descending").withColumn(
        "precision", F.expr("tp / (tp + fp)")
    )


def pr_curve(risk_counts: DataFrame) -> DataFrame:
    """Compute the exact precision-recall curve, with one ``threshold`` per distinct risk."""
    recall = ratio_or_zero(F.col("tp"), risk_counts.agg(F.sum("positives")).scalar())
    return (
        add_cumulative_counts(risk_counts)
        .selectExpr("risk AS threshold", "tp", "fp", "precision")
        .withColumn("recall", recall)
    )


def best_f1(risk_counts: DataFrame) -> DataFrame:
    """Return the PR curve point with the highest F1 (lowest threshold on ties), or no rows for empty input."""
    f1 = f"2 * precision * recall / (precision + recall + {F1_EPSILON}D) AS f1"
    candidates = pr_curve(risk_counts).selectExpr(
        "threshold", "precision", "recall", f1
    )
    return candidates.orderBy(F.desc("f1"), "threshold").limit(1)


def tune_threshold(risk_counts: DataFrame) -> float | None:
    """Return the alarm threshold selected by ``best_f1``, or None for empty input."""
    best = best_f1(risk_counts).first()
    return best.threshold if best else None


def min_cost_threshold(
    risk_counts: DataFrame, alarm_cost: float, miss_cost: float
) -> float | None:
    """Return the threshold that minimises the total cost of alarms and false negatives.

    Ties go to the highest threshold. Returns None if no threshold is cheaper than raising no alarms.
    """
    savings = F.col("tp") * miss_cost - (F.col("tp") + F.col("fp")) * alarm_cost
    best = (
        add_cumulative_counts(risk_counts)
        .where(savings > 0)
        .orderBy(savings.desc(), F.desc("risk"))
        .first()
    )
    return best.risk if best else None


def policy_costs(
    risk_counts: DataFrame,
    thresholds: Mapping[str, float | None],
    alarm_cost: float,
    miss_cost: float,
) -> DataFrame:
    """Compute ``n_flagged``, ``n_missed`` and ``cost`` per ``policy`` (a named ``threshold``; None flags nothing)."""
    policies = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values())).cast("array<double>")
    )
    counts = (
        risk_counts.select("*", F.explode(policies).alias("policy", "threshold"))
        .groupBy("policy", "threshold")
        .agg(
            F.expr("sum(if(risk >= threshold, positives + negatives, 0)) AS n_flagged"),
            F.expr("sum(if(risk >= threshold, 0, positives)) AS n_missed"),
        )
    )
    return counts.withColumn(
        "cost",
        F.col("n_flagged") * float(alarm_cost) + F.col("n_missed") * float(miss_cost),
    )


def get_test_counts_and_threshold(scores: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the test set's risk counts and the threshold tuned on the validation set. Requires a ``split`` column."""
    risk_counts = count_by_risk(scores.where("split != 'train'"), by=["split"])
    return in_split(risk_counts, "test"), tune_threshold(
        in_split(risk_counts, "validation")
    )


def ranking_quality(risk_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scores``, ``n_positive``, ``base_rate``, ``mean_risk``, ``pr_auc`` and ``ranking_lift`` per group.

    ``pr_auc`` is the average precision. Lift is relative to the base rate, which is what a random ranking achieves.
    """
    summary = (
        add_cumulative_counts(risk_counts, by).groupBy(*by).agg(*_ranking_aggregates())
    )
    return summary.withColumn("ranking_lift", F.try_divide("pr_auc", "base_rate"))


def collect_ranking_quality(scores: DataFrame) -> Row:
    """Compute ``ranking_quality`` over all ``scores`` and collect the result to the driver."""
    return ranking_quality(count_by_risk(scores)).first()


def alarm_quality(risk_counts: DataFrame, threshold: float | None) -> DataFrame:
    """Return one row of ranking metrics plus ``n_flagged``, ``precision`` and ``recall`` at ``threshold``.

    The result is empty if ``threshold`` is None or there are no scores.
    """
    threshold_col = F.lit(threshold).cast("double")
    flagged = (F.col("risk") >= threshold_col).cast("long")
    true_positives = F.sum(flagged * F.col("positives"))
    predicted_positives = F.sum(flagged * F.expr("positives + negatives"))
    summary = add_cumulative_counts(risk_counts).agg(
        *_ranking_aggregates(),
        threshold_col.alias("threshold"),
        predicted_positives.alias("n_flagged"),
        ratio_or_zero(true_positives, predicted_positives).alias("precision"),
        ratio_or_zero(true_positives, F.sum("positives")).alias("recall"),
    )
    return summary.where("n_flagged IS NOT NULL")


def class_report(risk_counts: DataFrame, threshold: float | None) -> DataFrame:
    """Build a classification report at ``threshold``.

    Includes per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages. The result is
    empty if ``threshold`` is None or there are no scores.
    """
    predictions = risk_counts.withColumn(
        "flagged", (F.col("risk") >= F.lit(threshold).cast("double")).cast("long")
    )
    confusion_matrix = predictions.selectExpr(
        "sum(flagged * positives) AS tp",
        "sum(flagged * negatives) AS fp",
        "sum((1 - flagged) * positives) AS fn",
        "sum((1 - flagged) * negatives) AS tn",
    ).where("tp IS NOT NULL")
    n_correct = F.col("hits")
    support = F.col("support")
    class_metrics = confusion_matrix.selectExpr(
        "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn) AS (class, hits, predicted, support)"
    ).withColumns(
        {
            "precision": ratio_or_zero(n_correct, F.col("predicted")),
            "recall": ratio_or_zero(n_correct, support),
            "f1": ratio_or_zero(2 * n_correct, F.col("predicted") + support),
        }
    )

    # Every report row is a mean over classes; accuracy equals support-weighted recall.
    is_accuracy = F.col("row_name") == "accuracy"
    weight = F.when(
        F.col("row_name").isin("accuracy", "weighted avg"), support
    ).otherwise(1)

    def weighted_mean(metric: str) -> Column:
        return F.sum(weight * F.col(metric)) / F.sum(weight)

    return (
        class_metrics.withColumn(
            "row_name",
            F.expr("explode(array(class, 'accuracy', 'macro avg', 'weighted avg'))"),
        )
        .groupBy("row_name")
        .agg(
            F.when(~is_accuracy, weighted_mean("precision")).alias("precision"),
            F.when(~is_accuracy, weighted_mean("recall")).alias("recall"),
            F.when(is_accuracy, weighted_mean("recall"))
            .otherwise(weighted_mean("f1"))
            .alias("f1"),
            F.sum(support).alias("support"),
        )
    )


def approx_ranking_quality(scores: DataFrame, n_edges: int = 4096) -> DataFrame:
    """Return one row of ``n_scores``, ``n_positive`` and ``approx_pr_auc``, in two passes that shuffle only aggregates.

    Average precision is the mean of the precision at each positive's risk. The first pass uses quantiles of the
    positives' risks as bucket edges. The second counts the scores at and between these edges, giving exact precision
    at each edge. Precision is interpolated only for positives between two edges (about one in ``n_edges`` per
    bucket), so the error stays near ``ln(n_edges) / n_edges`` regardless of the score distribution.
    """
    # Add 0 to normalise -0.0 to 0.0, which the bucket search would otherwise treat as distinct.
    scores = scores.withColumn("risk", F.col("risk") + 0.0)
    probabilities = F.from_json(
        F.lit(json.dumps([step / n_edges for step in range(n_edges + 1)])),
        "array<double>",
    )
    quantiles = (
        scores.where("label = 1")
        .agg(F.percentile_approx("risk", probabilities, 2 * n_edges))
        .first()[0]
    )
    edges = np.array(quantiles or [0.0])
    # Each edge gets its own bucket, so there are at most 2 * n_edges + 3 buckets.
    bounds = np.unique([-np.inf, *edges, *np.nextafter(edges, np.inf), np.inf])
    bucket_counts = (
        Bucketizer(splits=bounds.tolist(), inputCol="risk", outputCol="cell")
        .transform(scores)
        .groupBy("cell")
        .agg(
            F.sum("label").alias("positives"),
            F.count("*").alias("n"),
            F.expr("min(risk) = max(risk) AS is_tie"),
        )
    )
    descending_window = Window.orderBy(F.desc("cell"))
    interpolation_weight = F.when(F.col("is_tie"), 0.0).otherwise(0.5)
    true_positives = F.sum("positives").over(
        descending_window
    ) - interpolation_weight * (F.col("positives") - 1)
    predicted_positives = F.sum("n").over(descending_window) - interpolation_weight * (
        F.col("n") - 1
    )
    return bucket_counts.withColumn(
        "precision", true_positives / predicted_positives
    ).agg(
        F.expr("coalesce(sum(n), 0) AS n_scores"),
        F.expr("coalesce(sum(positives), 0) AS n_positive"),
        _average_precision().alias("approx_pr_auc"),
    )


def _average_precision() -> Column:
    return ratio_or_zero(F.expr("sum(positives * precision)"), F.sum("positives"))


def _ranking_aggregates() -> list[Column]:
    n_scores = F.expr("sum(positives + negatives)")
    return [
        n_scores.alias("n_scores"),
        F.sum("positives").alias("n_positive"),
        ratio_or_zero(F.sum("positives"), n_scores).alias("base_rate"),
        (F.expr("sum(risk * (positives + negatives))") / n_scores).alias("mean_risk"),
        _average_precision().alias("pr_auc"),
    ]
