"""Jobs that build vehicle risk reports from logged production scores. Only vehicles with an outcome are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.aggregates import bounded_mean
from wearcast.functions.risk import risk_band
from wearcast.operators import reports, scores, splits
from wearcast.plans.inputs import load_risk_log_and_outcomes
from wearcast.sources.shared import checkpointed


def vehicle_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per vehicle and assign a band by mean risk: high above 0.7, medium above 0.4, else low."""
    return scores.labelled_vehicles(*load_risk_log_and_outcomes(spark, data_dir))


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the fleet and the observed failure rate in each risk band."""
    return reports.band_summary(vehicle_risk_bands(spark, data_dir))


def compare_model_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how vehicles and observed repairs would move between bands if the candidate replaced the production model.

    Only readouts that both models scored are compared.
    """
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    risk_columns = {"band": "risk", "candidate_band": "candidate_risk"}
    paired_scores = scores.deduplicate_scores(
        scores.drop_missing_scores(risk_log, risk_columns.values()),
        risk_columns.values(),
    )
    vehicles = paired_scores.groupBy("vehicle_id").agg(
        *(
            risk_band(bounded_mean(risk)).alias(name)
            for name, risk in risk_columns.items()
        )
    )
    return reports.failures_by_band(
        vehicles.join(splits.get_labels(outcomes), "vehicle_id"), list(risk_columns)
    )


def inspection_queue(
    spark: SparkSession, data_dir: str, length: int = reports.QUEUE_LENGTH
) -> DataFrame:
    """Return the top ``length`` vehicles to inspect (40 by default), ranked by mean risk."""
    return reports.inspection_queue(vehicle_risk_bands(spark, data_dir), length).drop(
        "mean_risk"
    )


def inspection_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative gain curve: failures found for each inspection budget from 1% to 100% of the fleet."""
    return reports.gain_curve(vehicle_risk_bands(spark, data_dir))


def highest_risk_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk readout, the first case to explain, with the number of readouts tied at that risk."""
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    labels = splits.get_labels(outcomes)
    valid_scores = scores.drop_missing_scores(risk_log)
    vehicle_max_risks = (
        valid_scores.groupBy("vehicle_id")
        .agg(F.max("risk").alias("risk"))
        .join(labels, "vehicle_id")
    )
    max_risk = vehicle_max_risks.agg(F.max("risk")).first()[0]
    tied_scores = scores.scores_for_vehicles(
        risk_log.where(F.col("risk") == max_risk), labels
    )
    first_readout = F.min(
        F.struct("vehicle_id", "time_step", "readout_id", "label")
    ).alias("first")
    return (
        tied_scores.groupBy("risk")
        .agg(first_readout, F.count("*").alias("n_tied"))
        .select(
            "first.readout_id",
            "first.vehicle_id",
            "first.time_step",
            "risk",
            "first.label",
            "n_tied",
        )
    )


def timeline_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 18 vehicles to chart: up to six highest-risk failed ones, plus healthy ones across the risk range."""
    return reports.timeline_cohort(checkpointed(vehicle_risk_bands(spark, data_dir)))


def risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full risk history of each vehicle in ``timeline_cohort``, indexed by readout number."""
    risk_log, outcomes = load_risk_log_and_outcomes(spark, data_dir)
    cohort = reports.timeline_cohort(
        checkpointed(scores.labelled_vehicles(risk_log, outcomes))
    )
    cohort_scores = reports.filter_to_cohort(
        scores.drop_missing_scores(risk_log), cohort
    )
    return reports.risk_timelines(cohort_scores.dropDuplicates(["readout_id"]))
