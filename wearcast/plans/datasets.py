"""Jobs that label the features, split them by vehicle, check for target leakage and drift, and summarise outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import drift, leaks, splits, survival
from wearcast.operators.features import feature_table, features_where
from wearcast.operators.keys import merge_messages, prefilter_by_keys
from wearcast.plans.inputs import load_readouts_and_splits
from wearcast.sources.shared import checkpointed, materialised
from wearcast.sources.store import Store
from wearcast.sources.tables import read_table
from wearcast.spec import FLEET, MERGED


def vehicle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled vehicles to ten stratified folds: seven for train, two for validation and one for test."""
    _, vehicles = load_readouts_and_splits(spark, data_dir)
    return vehicles.select("vehicle_id", "label", "fold", "split")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts, base rate, all-negative baseline accuracy and positive class weight for each split."""
    return splits.class_balance(*load_readouts_and_splits(spark, data_dir))


def labelled_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 165 model inputs for each readout of a vehicle with an outcome, excluding leaky features."""
    labels = splits.get_labels(read_table(spark, data_dir, "outcomes"))
    labelled_df = feature_table(
        read_table(spark, data_dir, "readouts"), entities=labels
    )
    return labelled_df.select("readout_id", "vehicle_id", "label", *FLEET.model_inputs)


def write_split_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weighted train, validation and test sets, so that later jobs reuse exactly the same vehicles.

    Writes ``datasets``, partitioned by split so that each can be read alone, and the test ids as ``holdout_vehicles``.
    Every readout has weight 1, except positive (repaired) train readouts, which are weighted to balance the classes.
    """
    readouts, vehicles = load_readouts_and_splits(spark, data_dir)
    vehicles = checkpointed(vehicles)
    train_stats = splits.in_split(
        splits.class_balance(readouts, vehicles), "train"
    ).first()
    weight = F.when(
        F.col("split") == "train",
        splits.class_weight(train_stats.n_negative, train_stats.n_positive),
    ).otherwise(1.0)
    metadata_cols = ["readout_id", "vehicle_id", "split", "label", "weight"]
    features_df = feature_table(
        readouts, entities=vehicles.withColumn("weight", weight)
    )
    with Store(spark, out_dir).transaction() as store:
        stored_df = store.write(
            "datasets",
            features_df.select(*metadata_cols, *FLEET.model_inputs),
            partition_by=["split"],
        )
        store.write(
            "holdout_vehicles", splits.in_split(vehicles, "test").select("vehicle_id")
        )
    return stored_df.select(*metadata_cols)


def leak_proxy_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every feature with the label and the study length on the train split to detect target leakage."""
    readouts, vehicles = load_readouts_and_splits(spark, data_dir)
    train_df = feature_table(readouts, entities=splits.in_split(vehicles, "train"))
    corr_df = leaks.correlations(
        train_df,
        [*FLEET.model_inputs, *FLEET.length_proxies],
        {"label_corr": "label", "length_corr": "study_length"},
    )
    is_model_input = ~F.col("feature").isin(FLEET.length_proxies)
    return corr_df.select(
        "feature",
        is_model_input.alias("is_model_input"),
        "n_present",
        "label_corr",
        "length_corr",
    )


def input_drift_report(
    spark: SparkSession, data_dir: str, max_psi: float = 0.2
) -> DataFrame:
    """Measure each model input's drift between the train split and the feed, as a warning before labels arrive.

    Inputs for the feed's readouts are computed from their vehicles' full histories. An input is flagged as ``drifted``
    if its population stability index exceeds ``max_psi``.
    """
    readouts, vehicles = load_readouts_and_splits(spark, data_dir)
    feed = read_table(spark, data_dir, "readout_feed")
    histories = materialised(
        merge_messages(prefilter_by_keys(readouts, feed, "vehicle_id"), feed)
    )
    baseline_df = feature_table(readouts, entities=splits.in_split(vehicles, "train"))
    recent_df = features_where(histories, "message_id IS NOT NULL", MERGED)
    return drift.compute_psi(baseline_df, recent_df, FLEET.model_inputs).withColumn(
        "drifted", F.col("psi") > max_psi
    )


def repair_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of vehicles still unrepaired at each age, for the fleet and every specification value.

    The fleet is the group 'all'. Null values and vehicles without specifications form one group per attribute.
    """
    specifications = read_table(spark, data_dir, "specifications")
    studies = splits.get_studies(read_table(spark, data_dir, "outcomes")).join(
        specifications, "vehicle_id", "left"
    )
    group_cols = [
        F.lit("all").alias("all"),
        *(name for name in specifications.columns if name != "vehicle_id"),
    ]
    unpivoted_df = studies.unpivot(
        ["label", "study_length"], group_cols, "spec_name", "spec_value"
    )
    return survival.kaplan_meier(unpivoted_df, by=["spec_name", "spec_value"])
