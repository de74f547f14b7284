"""Cleaning and labelling of the production score log, which may contain duplicates and missing values."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from wearcast.functions.missing import nan_to_null
from wearcast.operators import reports, splits
from wearcast.spec import FLEET


def drop_missing_scores(
    risk_log: DataFrame, columns: Collection[str] = ("risk",)
) -> DataFrame:
    """Drop log records with a null or NaN in any of ``columns``."""
    return risk_log.dropna(subset=list(columns))


def deduplicate_scores(
    risk_log: DataFrame, columns: Collection[str] = ("risk",)
) -> DataFrame:
    """Return one row per scored readout with its keys and score ``columns``, converting NaN to null."""
    scores = risk_log.select(*FLEET.keys, *columns).withColumns(
        {column: nan_to_null(column) for column in columns}
    )
    return scores.dropDuplicates(["readout_id", "vehicle_id"])


def scores_for_vehicles(risk_log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return deduplicated, non-missing scores for ``vehicles``, joined with that table's columns."""
    return splits.join_vehicles(
        deduplicate_scores(drop_missing_scores(risk_log)), vehicles, keys_from=risk_log
    )


def labelled_scores(risk_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return deduplicated, non-missing scores with their ``label``, for vehicles that have an outcome."""
    return scores_for_vehicles(risk_log, splits.get_labels(outcomes))


def labelled_vehicles(risk_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``label`` and ``vehicle_risk`` per vehicle with a score and an outcome, aggregating before the join."""
    return splits.get_labels(outcomes).join(
        reports.vehicle_risk(deduplicate_scores(drop_missing_scores(risk_log))),
        "vehicle_id",
    )


def split_scores(risk_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return deduplicated, non-missing scores with ``label`` and ``split``.

    Only vehicles with both a score and an outcome are included and assigned a split.
    """
    vehicles = splits.split_vehicles(drop_missing_scores(risk_log), outcomes)
    return scores_for_vehicles(
        risk_log, vehicles.select("vehicle_id", "label", "split")
    )
