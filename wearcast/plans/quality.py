"""Data quality jobs for the fleet's input data: uploads, missing values, duplicates, coverage and value ranges."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wearcast.errors import IncompleteDataError
from wearcast.operators import audits, features, profiling, uploads
from wearcast.operators.keys import latest_per_key
from wearcast.plans.phases import SOURCE_TABLES
from wearcast.sources.shared import checkpointed, materialised
from wearcast.sources.store import Store
from wearcast.sources.tables import read_repartitioned, read_table
from wearcast.spec import FEED, FLEET

log = logging.getLogger(__name__)


def parse_readout_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the lines uploaded by depots into typed readouts, and quarantine invalid lines with the rejection reason.

    Writes ``uploaded_readouts`` and ``rejected_lines``, and returns the former.
    """
    store = Store(spark, out_dir)
    validated_df = checkpointed(
        uploads.validate_lines(read_repartitioned(spark, data_dir, "readout_lines"))
    )
    store.write(
        "rejected_lines", validated_df.where("verdict NOT IN ('skipped', 'accepted')")
    )
    return store.write("uploaded_readouts", uploads.parse_lines(validated_df))


def readout_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each uploaded file by validation status."""
    return uploads.count_statuses_per_file(
        uploads.validate_lines(read_repartitioned(spark, data_dir, "readout_lines"))
    )


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each uploaded column from all lines, and count the values that force a wider type."""
    return uploads.infer_types(read_repartitioned(spark, data_dir, "readout_lines"))


def describe_named_columns(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = ()
) -> DataFrame:
    """Return the position and data type of each source table column in ``names``, or of all columns if it is empty."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    column_metadata = {
        name: profiling.describe_columns(df, names or None)
        for name, df in tables.items()
    }
    return profiling.stacked(column_metadata).drop("nullable")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null or NaN count of every column in readouts, outcomes and specifications."""
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    return profiling.stacked(
        {name: profiling.column_profile(df) for name, df in tables.items()}
    )


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten readout columns with the most missing values, with the number of affected vehicles for each."""
    return audits.worst_gaps(read_table(spark, data_dir, "readouts"))


def duplicate_readout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate readouts by vehicle and time, distinguishing exact duplicates (one variant) from conflicts."""
    return audits.repeated_readouts(read_table(spark, data_dir, "readouts"))


def completeness_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and impute the feed messages, and report the remaining missing values per sensor.

    The delivery is published as ``clean_delivery`` only if every sensor passes. Otherwise the failing ones are logged.
    """
    feed = read_table(spark, data_dir, "readout_feed")
    messages = materialised(latest_per_key(feed, ["message_id"], ["received_at"]))
    try:
        with Store(spark, out_dir).transaction() as store:
            imputed_df = store.write(
                "clean_delivery", features.impute_missing(messages, FEED)
            )
            report_df = checkpointed(audits.fill_report(messages, imputed_df, FEED))
            if failed_checks := report_df.where("NOT passed").collect():
                raise IncompleteDataError(row.column_name for row in failed_checks)
    except IncompleteDataError as error:
        log.warning("delivery blocked; %s", error)
    return report_df


def vehicle_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vehicles across the three source tables to show what the label join would drop."""
    return audits.coverage(
        *(read_table(spark, data_dir, name) for name in SOURCE_TABLES)
    )


def counter_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a cumulative counter decreases after a reset or a spike, which distorts the delta features."""
    return audits.counter_drops(read_table(spark, data_dir, "readouts"))


def approx_sensor_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 256 quantile bins per sensor for range checks, with a rank error of at most 0.1%."""
    return profiling.bin_edges(
        read_repartitioned(spark, data_dir, "readouts"), FLEET.sensors
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact range and approximate distinct count, to detect dead or stuck sensors."""
    return profiling.distinct_profile(
        read_repartitioned(spark, data_dir, "readouts"), FLEET.sensors
    )
