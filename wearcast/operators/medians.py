"""Exact per-entity medians, including for histories too large for a single task."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import quote
from wearcast.operators.cells import explode_non_missing
from wearcast.operators.slices import MAX_CUTS, Slices
from wearcast.spec import SeriesSpec

_SAMPLES_PER_BAND = 16


def history_medians(readouts: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute ``_medians`` per entity: a map from each counter's index to the median of its non-missing values."""
    slices = Slices.plan(readouts, [spec.entity], spec.order)
    map_entries = ", ".join(
        f"{i}, median(nanvl(double({quote(name)}), NULL))"
        for i, name in enumerate(spec.counters)
    )
    short_histories = readouts.where(~slices.is_split().eqNullSafe(True))
    medians = short_histories.groupBy(spec.entity).agg(
        F.expr(f"map({map_entries}) AS _medians")
    )
    if not slices.split_groups:
        return medians
    long_histories = readouts.where(slices.is_split())
    return medians.unionByName(
        long_history_medians(long_histories, spec.entity, spec.counters, slices.n_rows)
    )


def long_history_medians(
    df: DataFrame, entity: str, columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Compute ``_medians`` per entity: a map from index in ``columns`` to the exact median of the non-missing values.

    ``df`` must have at most ``max_rows`` rows and contain only split entities, whose number is bounded. Values are
    bucketed into bands using sampled boundaries, and per-band counts identify the bands containing the median.
    Clamping all other values to the bounds of those bands preserves the median and leaves few distinct values to
    shuffle.
    """
    series_key = [entity, "_column_no"]
    max_values = max_rows * len(columns)
    n_bands = min(math.isqrt(max_values), MAX_CUTS)
    sample = df.sample(min(1.0, _SAMPLES_PER_BAND * n_bands / max_values), seed=0)
    sample_values = (
        explode_non_missing(sample, [], columns).toArrow()["_value"].to_numpy()
    )
    edges = np.unique(
        [-np.inf, 0.0, *np.unique(sample_values)[::_SAMPLES_PER_BAND], np.inf]
    )

    values = explode_non_missing(df, [entity], columns)
    running_window = Window.partitionBy(*series_key).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_bounds = (
        Bucketizer(splits=edges.tolist(), inputCol="_value", outputCol="_band")
        .transform(values)
        .groupBy(*series_key, "_band")
        .agg(
            F.count("*").alias("_n"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumns(
            {
                "_through": F.sum("_n").over(running_window),
                "_total": F.sum("_n").over(full_window),
            }
        )
        .where("_total BETWEEN 2 * (_through - _n) AND 2 * _through")
        .groupBy(*series_key)
        .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
    return (
        values.join(F.broadcast(median_bounds), series_key)
        .groupBy(
            *series_key, F.expr("least(greatest(_value, _low), _high) AS _clamped")
        )
        .count()
        .groupBy(*series_key)
        .agg(F.expr("percentile(_clamped, 0.5D, count) AS _median"))
        .groupBy(entity)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(_column_no, _median))) AS _medians"
            )
        )
    )
