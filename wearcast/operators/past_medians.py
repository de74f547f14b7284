"""Exact medians of the values preceding each missing counter value.

A slice of ``c`` readouts can shift the median of the prior values by at most ``c / 2`` ranks. Each slice of a long
history therefore needs only the prior values near the median, plus counts of those below and above them. With this
context, slices can be processed independently.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearcast.operators.cells import column_name, explode_non_missing
from wearcast.operators.medians import long_history_medians
from wearcast.operators.slices import SLICE, Slices
from wearcast.sources.shared import checkpointed
from wearcast.sources.tables import small_table
from wearcast.spec import FLEET, SeriesSpec


def past_medians(readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Return the keys, ``counter``, ``n_earlier``, ``past_median`` and ``history_median`` per missing counter value."""
    entity = spec.entity
    slices = Slices.plan(readouts, [entity], spec.order)
    sliced = slices.assign(readouts.select(*spec.keys, *spec.counters))
    long_histories = sliced.where(slices.is_split())
    context = (
        _build_prior_context(long_histories, slices, spec)
        if slices.cuts
        else _empty_context(sliced, entity)
    )

    # Bundle short histories into groups of about half a slice to amortise NumPy call overhead.
    bundle_id = F.pmod(
        F.xxhash64(entity, SLICE), F.lit(2 * slices.n_rows // slices.slice_rows + 1)
    )
    median_schema = StructType.fromDDL(
        "_column_no int, n_earlier bigint, past_median double, history_median double"
    )
    gaps = (
        sliced.withColumn("_bundle", bundle_id)
        .groupBy("_bundle")
        .cogroup(context.withColumn("_bundle", bundle_id).groupBy("_bundle"))
        .applyInPandas(
            lambda bundle, bundle_context: _compute_bundle_medians(
                bundle, bundle_context, spec
            ),
            StructType([*(sliced.schema[key] for key in spec.keys), *median_schema]),
        )
    )
    if slices.cuts:
        medians = long_history_medians(
            long_histories, entity, spec.counters, slices.n_rows
        )
        gaps = gaps.join(F.broadcast(medians), entity, "left").withColumn(
            "history_median", F.expr("coalesce(_medians[_column_no], history_median)")
        )
    counter = column_name(spec.counters)
    return gaps.select(
        *spec.keys,
        counter.alias("counter"),
        "n_earlier",
        "past_median",
        "history_median",
    )


def _build_prior_context(
    long_histories: DataFrame, slices: Slices, spec: SeriesSpec
) -> DataFrame:
    """Summarise the values preceding each slice, per counter.

    Prior values near the median are collected in ``_values``, as arrays no longer than a slice. The rest are only
    counted, in ``_n_below`` and ``_n_above``. Values are classified using counts per time slice and value band.
    """
    entity = spec.entity
    series_key = [entity, "_column_no"]
    values = explode_non_missing(long_histories, [*spec.keys, SLICE], spec.counters)
    bands = Slices.plan(values, series_key, ["_value", *spec.order])
    values = values.select(
        *series_key,
        bands.slice_no().alias("_band"),
        F.col(SLICE).alias("_source"),
        "_value",
    )

    time_window = Window.partitionBy(*series_key, "_band").orderBy("_source")
    prior_counts = (
        values.groupBy(*series_key, "_band", "_source")
        .count()
        .withColumns(
            {
                "_n": F.sum("count").over(time_window),
                "_holds_until": F.coalesce(
                    F.lead("_source").over(time_window), slices.last_slice()
                ),
            }
        )
        .where("_source < _holds_until")
        .select(
            *series_key,
            "_band",
            "_n",
            F.explode(F.expr("sequence(_source + 1, _holds_until)")).alias(SLICE),
        )
    )

    # One row per slice of a split entity.
    slice_sizes = long_histories.groupBy(entity, SLICE).agg(
        F.count("*").alias("_slice_size")
    )
    band_window = Window.partitionBy(*series_key, SLICE).orderBy("_band")
    cumulative_count = F.sum("_n").over(band_window)
    total = F.sum("_n").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    margin = F.col("_slice_size") + 2
    grid = checkpointed(
        prior_counts.join(F.broadcast(slice_sizes), [entity, SLICE]).select(
            *series_key,
            SLICE,
            "_band",
            F.when(2 * cumulative_count < total - margin, F.col("_n")).alias(
                "_n_below"
            ),
            F.when(
                2 * (cumulative_count - F.col("_n")) > total + margin, F.col("_n")
            ).alias("_n_above"),
        )
    )

    # Join on both band and source slice to avoid skew when every slice needs the same band. A history has fewer
    # slices than the square root of the table's row count, so the lookup keys cannot outgrow the table.
    lookup_keys = grid.where("_n_below IS NULL AND _n_above IS NULL").select(
        *series_key,
        SLICE,
        "_band",
        F.explode(F.sequence(slices.first_slice(), F.col(SLICE) - 1)).alias("_source"),
    )
    join_key = [*series_key, "_band", "_source"]
    value_lists = values.groupBy(*join_key).agg(
        F.collect_list("_value").alias("_values")
    )
    median_candidates = value_lists.join(lookup_keys, join_key).select(
        *series_key, SLICE, "_values"
    )
    tail_counts = grid.groupBy(*series_key, SLICE).agg(
        F.sum("_n_below").alias("_n_below"), F.sum("_n_above").alias("_n_above")
    )
    context = median_candidates.unionByName(tail_counts, allowMissingColumns=True)
    # Re-alias the columns to avoid ambiguous references to the readouts they derive from.
    return context.toDF(*context.columns)


def _empty_context(df: DataFrame, entity: str) -> DataFrame:
    fields_ddl = f"_column_no int, {SLICE} int, _values array<double>, _n_below bigint, _n_above bigint"
    return small_table(
        df.sparkSession,
        [],
        StructType([df.schema[entity], *StructType.fromDDL(fields_ddl)]),
    )


def _compute_bundle_medians(
    bundle: pd.DataFrame, context: pd.DataFrame, spec: SeriesSpec
) -> pd.DataFrame:
    """Sort a bundle's readouts and context, index its slices in ``_run``, and compute gap medians for every counter."""
    slice_key = [spec.entity, SLICE]
    bundle = bundle.sort_values([*slice_key, *spec.order], ignore_index=True)
    bundle["_run"] = bundle.groupby(slice_key, dropna=False).ngroup()
    context = context.merge(
        bundle[[*slice_key, "_run"]].drop_duplicates(), on=slice_key
    ).sort_values("_run")
    return pd.concat(
        _gap_medians(bundle, context, spec, column_no)
        for column_no in range(len(spec.counters))
    )


def _gap_medians(
    bundle: pd.DataFrame, context: pd.DataFrame, spec: SeriesSpec, column_no: int
) -> pd.DataFrame:
    """Compute medians for one counter's missing values. ``history_median`` is valid only for unsplit entities."""
    counter_values = bundle[spec.counters[column_no]].to_numpy(float)
    is_missing = np.isnan(counter_values)
    context = context[context["_column_no"] == column_no]
    candidates = context.dropna(subset="_values")

    n_slices = bundle["_run"].iloc[-1] + 1
    n_local = np.bincount(bundle["_run"][~is_missing], minlength=n_slices)
    candidate_slices = np.repeat(
        candidates["_run"].to_numpy(int),
        [len(values) for values in candidates["_values"]],
    )
    n_candidates = np.bincount(candidate_slices, minlength=n_slices)
    n_below, n_above = (
        np.bincount(
            context["_run"], np.nan_to_num(context[column].to_numpy(float)), n_slices
        ).astype(int)
        for column in ("_n_below", "_n_above")
    )

    # Flatten into one array, with each slice's context values immediately before its local values.
    offsets = np.cumsum(n_local) - n_local
    values = np.insert(
        counter_values[~is_missing],
        offsets[candidate_slices],
        np.concatenate([[], *candidates["_values"]]),
    )
    gap_slices = bundle["_run"].to_numpy()[is_missing]
    start = (offsets + np.cumsum(n_candidates) - n_candidates)[gap_slices]
    prefix_length = (
        n_candidates[gap_slices]
        + np.cumsum(~is_missing)[is_missing]
        - offsets[gap_slices]
    )
    n_earlier = prefix_length + n_below[gap_slices] + n_above[gap_slices]
    n_in_slice = (n_candidates + n_local)[gap_slices]
    return bundle.loc[is_missing, spec.keys].assign(
        _column_no=column_no,
        n_earlier=n_earlier,
        past_median=_range_medians(
            values, start, start + prefix_length, n_earlier, n_below[gap_slices]
        ),
        history_median=_range_medians(values, start, start + n_in_slice, n_in_slice, 0),
    )


def _range_medians(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, n: np.ndarray, n_below
) -> np.ndarray:
    """Compute the median of each set of ``n`` values from its candidates in ``values[start:end]``.

    ``n_below`` is the number of smaller values omitted from each range.
    """
    medians = np.full(len(n), np.nan)
    is_nonempty = n > 0
    median_ranks = np.array([(n - 1) // 2, n // 2]) - n_below
    lower, upper = kth_smallest(
        values, start[is_nonempty], end[is_nonempty], median_ranks[:, is_nonempty]
    )
    medians[is_nonempty] = lower / 2 + upper / 2
    return medians


def kth_smallest(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the ``k[i]``-th smallest value (zero-based) of ``values[start[i]:end[i]]`` for each ``i``.

    All range queries are evaluated together, one bit of the values' ranks at a time as in a wavelet matrix, so the
    cost is independent of the range lengths.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    start, end, k = np.broadcast_arrays(start, end, k)
    for bit in reversed(range(len(unique_values).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        zeros_before = np.concatenate([[0], np.cumsum(is_zero)])
        n_zeros = zeros_before[end] - zeros_before[start]
        go_left = k < n_zeros
        start, end = (
            np.where(go_left, zeros_before[i], zeros_before[-1] + i - zeros_before[i])
            for i in (start, end)
        )
        k = np.where(go_left, k, k - n_zeros)
        ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])
    return unique_values[ranks[start]]
