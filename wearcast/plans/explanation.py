"""Jobs that explain a saved model with exact SHAP values, in log-odds.

The model is loaded from ``model_dir`` (a training job's output) if set, otherwise from the ``model_nodes`` input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.models.attributions import Attributions
from wearcast.models.boosting import SEED
from wearcast.operators import reports, sampling
from wearcast.operators.features import subset_features
from wearcast.plans import phases
from wearcast.plans.inputs import ActiveModel
from wearcast.sources.shared import checkpointed
from wearcast.sources.store import Store
from wearcast.sources.tables import read_table


def explain_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the saved model's top 20 features on its holdout set; see ``phases.explain`` for the output tables."""
    active_model = ActiveModel(spark, data_dir, model_dir)
    return phases.explain(
        Store(spark, out_dir), active_model.model, active_model.holdout_features()
    )


def readout_attributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's SHAP contribution to the margin of every holdout readout."""
    attributions = _holdout_attributions(ActiveModel(spark, data_dir, model_dir))
    return attributions.points().withColumn(
        "base_value", F.lit(attributions.model.base_value)
    )


def attribution_waterfall(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build a ten-step SHAP waterfall from the base value to the margin of the highest-risk holdout readout."""
    active_model = ActiveModel(spark, data_dir, model_dir)
    riskiest_readout = reports.riskiest_readout(
        active_model.model.score(active_model.holdout_features()), by="margin"
    )
    return Attributions.of(
        active_model.model, checkpointed(riskiest_readout)
    ).waterfalls()


def attribution_direction(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report whether high, low or missing values of the top 20 features increase or decrease risk."""
    attributions = _holdout_attributions(
        ActiveModel(spark, data_dir, model_dir)
    ).checkpointed()
    return attributions.direction(
        [row.feature for row in attributions.ranking().collect()]
    )


def attribution_by_sensor(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the physical sensors by importance, summing the SHAP values of all features derived from each."""
    return _holdout_attributions(ActiveModel(spark, data_dir, model_dir)).by_sensor()


def inspection_queue_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three features that increase risk most for each holdout vehicle in the inspection queue."""
    active_model = ActiveModel(spark, data_dir, model_dir)
    scored = checkpointed(active_model.model.score(active_model.holdout_features()))
    queue = reports.inspection_queue(reports.vehicle_risk(scored, by=["label"]))
    queue = queue.selectExpr("vehicle_id", "rank AS queue_rank", "mean_risk")
    attributions = Attributions.of(
        active_model.model,
        scored.join(F.broadcast(queue), "vehicle_id"),
        keep=queue.columns,
    )
    reasons = attributions.reasons(per=queue.columns)
    return reasons.select(
        "vehicle_id", "reason_no", "queue_rank", "mean_risk", "feature", "mean_shap"
    )


def sampled_attribution_summary(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 5000,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate fleet-wide feature importance from a reproducible random sample of readouts.

    Features for the sampled readouts are computed from each vehicle's full history.
    """
    readouts = read_table(spark, data_dir, "readouts")
    active_model = ActiveModel(spark, data_dir, model_dir)
    n_readouts = readouts.count()
    sampled_keys = sampling.sample_by_hash(
        readouts.select("readout_id", "vehicle_id"),
        "readout_id",
        sample_size,
        n_readouts,
        SEED,
    )
    history_features = subset_features(
        readouts, sampled_keys.select("vehicle_id").distinct()
    )
    sampled_features = history_features.join(
        sampled_keys, ["vehicle_id", "readout_id"], "left_semi"
    )
    importance = Attributions.of(
        active_model.model, active_model.with_inputs(sampled_features)
    ).importance()
    return importance.selectExpr(
        "feature",
        "mean_abs_shap",
        "n_readouts AS n_sampled",
        f"{n_readouts}L AS n_readouts",
    )


def _holdout_attributions(active_model: ActiveModel) -> Attributions:
    return Attributions.of(active_model.model, active_model.holdout_features())
