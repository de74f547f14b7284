"""Jobs that upsert readouts and outcomes, impute missing values and derive features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.missing import nan_to_null
from wearcast.operators import features, histograms, keys, profiling, splits
from wearcast.operators.past_medians import past_medians
from wearcast.sources.store import Store
from wearcast.sources.tables import read_table
from wearcast.spec import FLEET, TRENDS, SeriesSpec, trend_columns


def clean_readouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counters with the vehicle's median and missing bins with 0; counters never reported stay null."""
    return features.impute_missing(read_table(spark, data_dir, "readouts"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-readout features: imputed sensors, histogram shapes, five-readout trends and observation length."""
    return features.feature_table(read_table(spark, data_dir, "readouts"))


def counter_trends(
    spark: SparkSession, data_dir: str, spec: SeriesSpec = FLEET
) -> DataFrame:
    """Compute each raw counter's rolling mean, rolling stddev and delta; a window with a missing value yields null."""
    readouts = read_table(spark, data_dir, "readouts").select(
        *spec.keys, *spec.counters
    )
    return features.add_raw_trends(readouts, spec).select(
        *spec.keys, *trend_columns(spec.counters)
    )


def event_series_trends(
    spark: SparkSession, data_dir: str, window: int = 3
) -> DataFrame:
    """Impute event values and compute per-user trends, reusing the fleet features on a timestamp-ordered schema."""
    events = read_table(spark, data_dir, "events")
    trends_df = features.compute_event_trends(
        events, "user_id", "ts", "value", window, tiebreak=("event_id",)
    )
    return trends_df.select(
        "user_id",
        "readout_no",
        "event_id",
        F.col("value").alias("filled_value"),
        *(F.col(f"value_{trend}").alias(trend) for trend in TRENDS),
        "readout_count",
    )


def past_only_median_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the point-in-time (live scoring) and full-history (training) medians for each missing counter value."""
    medians_df = past_medians(read_table(spark, data_dir, "readouts"))
    return medians_df.select(
        "readout_id",
        "counter",
        "vehicle_id",
        "n_earlier",
        "past_median",
        "history_median",
    )


def approx_vehicle_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's counter medians in one pass, with a rank error of at most 1%."""
    return profiling.approx_medians(
        read_table(spark, data_dir, "readouts"), FLEET.entity, FLEET.counters
    )


def fleet_histogram_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the usage histograms of repaired and healthy vehicles bin by bin, weighting all vehicles equally."""
    labels = splits.get_labels(read_table(spark, data_dir, "outcomes"))
    return histograms.profile_by_label(read_table(spark, data_dir, "readouts"), labels)


def ordered_series_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all readouts sorted by vehicle and time, and return their global and per-vehicle row numbers.

    Writes ``ordered_readouts``, whose files preserve the sort order when read in path order.
    """
    sorted_df = features.add_series_positions(
        read_table(spark, data_dir, "readouts")
    ).sortWithinPartitions("part", "row_no")
    exported_df = Store(spark, out_dir).write(
        "ordered_readouts", sorted_df, partition_by=["part"]
    )
    return exported_df.select(*FLEET.keys, "row_no", "readout_no")


def upsert_readouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the readouts, keeping the latest record for each vehicle and time step.

    ``current_readouts`` is seeded from the readouts table and replaced by each merge, so deliveries may be split, out
    of order or duplicated. Each row has either a ``readout_id`` or a ``message_id``, depending on its source.
    """
    store = Store(spark, out_dir)
    existing_df = (
        store.read("current_readouts")
        if store.has("current_readouts")
        else read_table(spark, data_dir, "readouts")
    )
    merged_df = keys.merge_messages(
        existing_df, read_table(spark, data_dir, "readout_feed")
    )
    current_df = merged_df.select(
        *keys.READOUT_KEY, "readout_id", "message_id", "sent_at", *FLEET.sensors
    )
    current_df = current_df.withColumns(
        {sensor: nan_to_null(sensor) for sensor in FLEET.sensors}
    )
    return store.write("current_readouts", current_df).drop("sent_at")


def upsert_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert workshop reports into the stored outcomes to keep labels current, with one row per vehicle.

    ``current_outcomes`` is seeded from the outcomes table and replaced by each merge that passes a uniqueness check on
    ``vehicle_id``. Invalid reports are added to ``quarantined_reports`` with the rejection reason.
    """
    store = Store(spark, out_dir)
    if not store.has("current_outcomes"):
        store.write("current_outcomes", read_table(spark, data_dir, "outcomes"))
    reports = read_table(spark, data_dir, "outcome_updates")
    invalid_df = keys.validate_reports(reports).where("problem IS NOT NULL")
    if store.has("quarantined_reports"):
        invalid_df = invalid_df.unionByName(store.read("quarantined_reports"))
    store.write("quarantined_reports", invalid_df.distinct())
    merged_df = keys.merge_reports(store.read("current_outcomes"), reports)
    current_df = store.write(
        "current_outcomes",
        merged_df,
        check=lambda df: keys.require_unique(df, "vehicle_id"),
    )
    return current_df.select(
        "vehicle_id", "length_of_study_time_step", "in_study_repair", "update_id"
    )
