"""Jobs that evaluate production risk scores against vehicle outcomes.

A score is a deduplicated ``risk_log`` row that has a risk and whose vehicle has an outcome. These vehicles are
assigned to splits as in a training run: thresholds are tuned on the validation split and evaluated on the test split.
Unless a job states otherwise, all readouts have equal weight.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.risk import prediction
from wearcast.operators import metrics, reliability, reports, scores, segments, splits
from wearcast.plans import phases
from wearcast.plans.inputs import load_risk_log_and_outcomes
from wearcast.sources.shared import checkpointed
from wearcast.sources.store import Store
from wearcast.sources.tables import read_table


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve of all scores, with one point per distinct risk."""
    return metrics.pr_curve(
        metrics.count_by_risk(
            scores.labelled_scores(*load_risk_log_and_outcomes(spark, data_dir))
        )
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and its lift over the base rate, per split and overall ('all')."""
    exploded_scores = scores.split_scores(
        *load_risk_log_and_outcomes(spark, data_dir)
    ).withColumn("split", F.expr("explode(array(split, 'all'))"))
    return metrics.ranking_quality(
        metrics.count_by_risk(exploded_scores, by=["split"]), by=["split"]
    ).drop("mean_risk")


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average precision of the active and candidate models without sorting their scores."""
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    score_columns = ("risk", "candidate_risk")
    labelled = splits.join_vehicles(
        scores.deduplicate_scores(risk_log, score_columns),
        splits.get_labels(outcomes),
        keys_from=risk_log,
    )
    labelled = checkpointed(labelled.select("label", *score_columns))

    def estimate_metrics(column: str) -> DataFrame:
        non_null_scores = labelled.selectExpr("label", f"{column} AS risk").dropna()
        return metrics.approx_ranking_quality(non_null_scores).select(
            F.lit(column).alias("score_column"), "*"
        )

    return reduce(DataFrame.unionByName, map(estimate_metrics, score_columns))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alarm threshold that maximises F1 on the validation split."""
    return metrics.best_f1(
        _validation_counts(*load_risk_log_and_outcomes(spark, data_dir))
    )


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tuned alarm threshold to the whole fleet's logged risks; a missing risk yields a null prediction."""
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    threshold = metrics.tune_threshold(_validation_counts(risk_log, outcomes))
    fleet_scores = splits.join_vehicles(
        scores.deduplicate_scores(risk_log),
        splits.get_labels(outcomes),
        "left",
        keys_from=risk_log,
    )
    return fleet_scores.select(
        "readout_id",
        "vehicle_id",
        "risk",
        F.lit(threshold).cast("double").alias("threshold"),
        prediction(F.col("risk"), threshold).alias("prediction"),
        "label",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class test precision, recall and F1 at the tuned threshold, plus accuracy and macro/weighted means."""
    return metrics.class_report(
        *metrics.get_test_counts_and_threshold(
            scores.split_scores(*load_risk_log_and_outcomes(spark, data_dir))
        )
    )


def metrics_record(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the scores on the test split, write the ``metrics`` JSON record, and return the stored record."""
    store = Store(spark, out_dir)
    phases.write_metrics(store, _test_quality(spark, data_dir))
    return phases.read_metrics(store).select(*phases.METRICS)


def inspection_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random and alarm-driven inspections by the number of failures found per 100 inspections."""
    return reports.inspection_value(_test_quality(spark, data_dir))


def metrics_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise test performance in four rounded metrics for non-technical readers."""
    return reports.metrics_card(_test_quality(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for test precision, recall, base rate and inspection lift.

    Resampling is done at the vehicle level.
    """
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    threshold = metrics.tune_threshold(_validation_counts(risk_log, outcomes))
    return reliability.bootstrap_alarm_intervals(
        splits.in_split(scores.split_scores(risk_log, outcomes), "test"), threshold
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged risks with observed failure rates in ten risk bins; class weighting inflates predicted risk."""
    return reliability.calibration(
        scores.labelled_scores(*load_risk_log_and_outcomes(spark, data_dir))
    )


def vehicle_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and evaluate on each vehicle's mean risk, so that vehicles with many readouts do not dominate."""
    return metrics.alarm_quality(
        *metrics.get_test_counts_and_threshold(_vehicle_scores(spark, data_dir))
    ).selectExpr(
        "threshold",
        "n_scores AS n_vehicles",
        "n_positive AS n_repaired",
        "n_flagged",
        "precision",
        "recall",
        "pr_auc",
        "base_rate",
    )


def inspection_policy_costs(
    spark: SparkSession,
    data_dir: str,
    inspection_cost: float = 1.0,
    breakdown_cost: float = 20.0,
) -> DataFrame:
    """Compute the cost of four inspection policies on the test split: none, all, best F1 and minimum cost.

    F1 weights an unnecessary inspection and a missed breakdown equally, although a breakdown costs far more. Vehicles
    are scored by mean risk, and both thresholds are tuned on the validation split. A null threshold flags no vehicles.
    """
    risk_counts = metrics.count_by_risk(
        _vehicle_scores(spark, data_dir).where("split != 'train'"), by=["split"]
    )
    validation_counts = splits.in_split(risk_counts, "validation")
    costs = (inspection_cost, breakdown_cost)
    tuned_thresholds = {
        "best_f1": metrics.tune_threshold(validation_counts),
        "cheapest": metrics.min_cost_threshold(validation_counts, *costs),
    }
    return metrics.policy_costs(
        splits.in_split(risk_counts, "test"),
        {"none": None, "all": 0.0, **tuned_thresholds},
        *costs,
    )


def metrics_by_specification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per specification value to find vehicle types where the model underperforms.

    Vehicles with a missing value or no specification row are grouped under a null ``spec_value``.
    """
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    specifications = read_table(spark, data_dir, "specifications")
    return segments.quality_by_specification(
        risk_log, splits.get_labels(outcomes), specifications
    )


def alarm_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repaired vehicle's alarms up to its repair and compute the lead time of the first alarm."""
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    threshold = metrics.tune_threshold(_validation_counts(risk_log, outcomes))
    repaired_vehicles = splits.get_studies(outcomes).where(
        "label = 1 AND study_length IS NOT NULL"
    )
    repairs = repaired_vehicles.selectExpr(
        "vehicle_id", "study_length AS repair_time_step"
    )
    alarms = scores.scores_for_vehicles(
        risk_log.where(prediction(F.col("risk"), threshold) == 1), repairs
    )
    pre_repair_stats = (
        alarms.where("time_step <= repair_time_step")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("n_alarms"),
            F.min("time_step").alias("first_alarm_time_step"),
        )
    )
    repairs_with_stats = repairs.join(pre_repair_stats, "vehicle_id", "left").fillna(
        {"n_alarms": 0}
    )
    return repairs_with_stats.withColumn(
        "lead_time", F.expr("repair_time_step - first_alarm_time_step")
    )


def _vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle with its mean risk, ``label`` and ``split``."""
    vehicles = scores.labelled_vehicles(
        *load_risk_log_and_outcomes(spark, data_dir)
    ).selectExpr("vehicle_id", "label", "mean_risk AS risk")
    return splits.assign_splits(checkpointed(vehicles))


def _validation_counts(risk_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    return metrics.count_by_risk(
        splits.in_split(scores.split_scores(risk_log, outcomes), "validation")
    )


def _test_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.alarm_quality(
        *metrics.get_test_counts_and_threshold(
            scores.split_scores(*load_risk_log_and_outcomes(spark, data_dir))
        )
    )
