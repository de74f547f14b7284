"""Imputation and feature engineering for raw readouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.missing import finite_or_null, nan_to_null
from wearcast.operators.histograms import keep_bins_where, pack_bins, unpack_bins
from wearcast.operators.keys import prefilter_by_keys
from wearcast.operators.medians import history_medians
from wearcast.operators.series import Series
from wearcast.operators.slices import SLICE, Slices
from wearcast.sources.shared import checkpointed
from wearcast.spec import FLEET, SeriesSpec


def impute_missing(readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Impute missing counters with the entity's median and missing bins with 0. Keeps all rows; never imputes keys."""
    return unpack_bins(
        _packed_series(readouts, spec).fill_counters().frame(), spec, readouts.columns
    )


def add_features(clean_readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Add observation length, histogram shape and trend features to already imputed readouts."""
    return _derive_features(
        _packed_series(clean_readouts, spec), clean_readouts.columns
    )


def feature_table(
    readouts: DataFrame,
    spec: SeriesSpec = FLEET,
    entities: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Apply the equivalent of ``impute_missing`` and ``add_features`` with a single shuffle.

    If given, ``entities`` (one row per entity) is joined to the readouts. Unless ``how`` is 'left', only those
    entities are processed.
    """
    return _derive_features(
        _packed_series(readouts, spec, entities, how).fill_counters(),
        _merge_column_names(readouts, entities),
    )


def subset_features(
    readouts: DataFrame, entities: DataFrame, spec: SeriesSpec = FLEET
) -> DataFrame:
    """Compute ``feature_table`` for a small subset of entities, filtering out other readouts during the scan."""
    filtered_df = prefilter_by_keys(readouts, entities, spec.entity)
    series = Series.of(
        pack_bins(filtered_df, spec), spec, entities, slices=Series.plan(readouts, spec)
    )
    return _derive_features(
        series.fill_counters(), _merge_column_names(readouts, entities)
    )


def features_where(
    readouts: DataFrame, condition: str, spec: SeriesSpec = FLEET
) -> DataFrame:
    """Return the rows of ``feature_table`` that match a SQL ``condition`` on non-sensor columns.

    Non-matching readouts are only needed for medians and trends, so they are shuffled and sorted without their bins.
    """
    series = Series.of(
        keep_bins_where(pack_bins(readouts, spec), spec, condition),
        spec,
        slices=Series.plan(readouts, spec),
    )
    return _derive_features(series.fill_counters(), readouts.columns).where(condition)


def add_raw_trends(readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Add counter trends without imputation. A window containing a missing value has a missing result."""
    return Series.of(readouts, spec).with_trends(spec.counters).frame()


def compute_event_trends(
    events: DataFrame,
    entity_col: str,
    time_col: str,
    counter_col: str,
    window_size: int,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Impute one counter and compute its trends over an event log that may contain duplicate keys.

    Rows missing an entity or time are dropped, and infinite values count as missing. Rows that tie on ``time_col`` and
    ``tiebreak`` are ordered by value, nulls last. Adds ``readout_no``, ``readout_count`` and the counter's trends.
    """
    value = finite_or_null(F.col(counter_col).cast("double"))
    # Exact duplicates are interchangeable, so any id can break the tie. Checkpointing keeps that id stable.
    keyed_df = checkpointed(
        events.dropna(subset=[entity_col, time_col]).select(
            entity_col,
            time_col,
            *tiebreak,
            value.alias(counter_col),
            F.coalesce(value, F.lit(float("inf"))).alias("_value_order"),
            F.monotonically_increasing_id().alias("_copy_id"),
        )
    )
    spec = SeriesSpec(
        entity_col,
        time_col,
        (*tiebreak, "_value_order", "_copy_id"),
        counters=(counter_col,),
        window=window_size,
    )
    series = (
        Series.of(keyed_df, spec)
        .with_readout_no()
        .with_history_stats(readout_count="count(*)")
    )
    return (
        series.fill_counters()
        .with_trends([counter_col])
        .frame()
        .drop("_value_order", "_copy_id")
    )


def get_latest_readouts(
    readouts: DataFrame, n: int, spec: SeriesSpec = FLEET
) -> DataFrame:
    """Return each entity's latest ``n`` readouts, with ``recency`` from 1. Tasks apply the limit before the shuffle."""
    recency_window = Window.partitionBy(spec.entity).orderBy(*map(F.desc, spec.order))
    return readouts.withColumn("recency", F.row_number().over(recency_window)).where(
        F.col("recency") <= n
    )


def latest_model_inputs(
    readouts: DataFrame, n: int, spec: SeriesSpec = FLEET
) -> DataFrame:
    """Return the keys, ``recency`` and model inputs of each entity's latest ``n`` readouts, matching ``feature_table``.

    For older readouts, only the counters are shuffled, to compute the medians.
    """
    recent_df = get_latest_readouts(
        pack_bins(readouts, spec), n + spec.window - 1, spec
    )
    imputed_cols = {
        name: F.coalesce(nan_to_null(name), F.col("_medians")[i])
        for i, name in enumerate(spec.counters)
    }
    imputed_df = recent_df.join(
        history_medians(readouts, spec), spec.entity, "left"
    ).withColumns(imputed_cols)
    series = Series.of(
        imputed_df, spec, slices=Slices.uncut(readouts, [spec.entity], spec.order)
    )
    latest_df = series.with_trends(spec.trended).frame().where(F.col("recency") <= n)
    return unpack_bins(latest_df, spec, [*spec.keys, "recency", *spec.model_inputs])


def add_series_positions(readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Number the readouts in entity and time order, with a single shuffle.

    Adds a global ``row_no`` and a per-entity ``readout_no``, both zero-based, and ``part``, which labels a range of
    consecutive rows within one partition. Part labels sort in row order.
    """
    entity_slices = Slices.plan(readouts, [spec.entity], spec.order, across_groups=True)
    global_slices = entity_slices.ungrouped()
    count_agg = (F.sum, F.lit(1))
    sliced_df = global_slices.assign(
        readouts.select(*spec.keys, F.struct("*").alias("_readout"))
    )
    return entity_slices.running(
        global_slices.running(sliced_df, {"row_no": count_agg}),
        {"readout_no": count_agg},
    ).selectExpr(
        "_readout.*",
        "row_no - 1 AS row_no",
        "readout_no - 1 AS readout_no",
        f"printf('p%06d', {SLICE}) AS part",
    )


def _packed_series(
    readouts: DataFrame,
    spec: SeriesSpec,
    entities: DataFrame | None = None,
    how: str = "inner",
) -> Series:
    return Series.of(
        pack_bins(readouts, spec), spec, entities, how, Series.plan(readouts, spec)
    )


def _merge_column_names(readouts: DataFrame, entities: DataFrame | None) -> list[str]:
    return list(
        dict.fromkeys(
            [*readouts.columns, *([] if entities is None else entities.columns)]
        )
    )


def _derive_features(
    imputed_series: Series, passthrough_cols: Sequence[str]
) -> DataFrame:
    spec = imputed_series.spec
    return unpack_bins(
        imputed_series.with_observation_length().with_trends(spec.trended).frame(),
        spec,
        [*passthrough_cols, *spec.derived],
    )
