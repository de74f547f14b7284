"""Backtesting: point-in-time features and outcome labels for each vehicle at given cutoff ages."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators import splits
from wearcast.operators.features import latest_model_inputs
from wearcast.operators.keys import prefilter_by_keys
from wearcast.sources.shared import materialised
from wearcast.spec import FLEET

_BACKTEST_SPEC = replace(FLEET, entity="replay")


def inputs_at_cutoffs(
    readouts: DataFrame, studies: DataFrame, cutoffs: Sequence[float], horizon: float
) -> DataFrame:
    """Return the latest model inputs as of each ``cutoff`` age, for every vehicle observed beyond that cutoff.

    Each (vehicle, cutoff) pair is a separate series, so later readouts cannot leak into the inputs, even via a median.
    ``label`` indicates a repair within ``horizon``, and is null if the study ended too early to tell (censored).
    """
    cutoff_array = F.array_distinct(F.array(*map(F.lit, cutoffs)).cast("array<double>"))
    horizon_end = F.col("cutoff") + horizon
    is_repaired = (F.col("label") == 1) & (F.col("study_length") <= horizon_end)

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        observed_df = df.withColumn("cutoff", F.explode(cutoff_array)).where(
            "study_length > cutoff"
        )
        return observed_df.withColumn(
            "replay", F.concat_ws("@", "vehicle_id", "cutoff")
        )

    study_readouts = splits.join_vehicles(
        prefilter_by_keys(readouts, studies, "vehicle_id"), studies, keys_from=readouts
    )
    history_df = materialised(
        explode_cutoffs(study_readouts)
        .where("time_step <= cutoff")
        .select(*_BACKTEST_SPEC.keys, *FLEET.sensors)
    )
    labels_df = explode_cutoffs(studies).withColumn(
        "label", F.when(is_repaired, 1).when(F.col("study_length") >= horizon_end, 0)
    )
    return (
        latest_model_inputs(history_df, 1, _BACKTEST_SPEC)
        .join(labels_df, "replay")
        .drop("replay", "recency")
    )
