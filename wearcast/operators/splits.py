"""Labels, folds and dataset splits. Assignment is per vehicle, so a vehicle's readouts never leak across splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.missing import finite_or_null
from wearcast.operators.slices import add_row_number, salted_join
from wearcast.sources.tables import small_table

SPLITS = ("train", "validation", "test")
# Number of folds that make up each split.
FOLDS_PER_SPLIT = (7, 2, 1)
N_FOLDS = sum(FOLDS_PER_SPLIT)


def get_studies(outcomes: DataFrame) -> DataFrame:
    """Return each vehicle's ``label`` (1 if the component was repaired) and ``study_length`` (null unless finite)."""
    return outcomes.select(
        "vehicle_id",
        F.col("in_study_repair").cast("int").alias("label"),
        finite_or_null(F.col("length_of_study_time_step").cast("double")).alias(
            "study_length"
        ),
    )


def get_labels(outcomes: DataFrame) -> DataFrame:
    return get_studies(outcomes).drop("study_length")


def get_holdout_labels(holdout: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the labels of the holdout vehicles that have an outcome."""
    return get_labels(outcomes).join(holdout, "vehicle_id", "left_semi")


def join_vehicles(
    df: DataFrame,
    vehicles: DataFrame,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``vehicles`` (one row per vehicle) to the readouts in ``df`` using a salted join."""
    return salted_join(df, vehicles, "vehicle_id", ["readout_id"], how, keys_from)


def assign_stratified_folds(
    vehicles: DataFrame, n_folds: int = N_FOLDS, keys_from: DataFrame | None = None
) -> DataFrame:
    """Assign ``fold`` round-robin over the vehicles sorted by label and id, which stratifies the folds by label."""
    numbered_df = add_row_number(
        vehicles, [], ["label", "vehicle_id"], "fold", keys_from
    )
    return numbered_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def assign_splits(
    vehicles: DataFrame,
    folds_per_split: tuple[int, int, int] = FOLDS_PER_SPLIT,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``fold`` and ``split`` to labelled vehicles, mapping folds to train, validation and test in that order."""
    train, validation, test = SPLITS
    n_train, n_validation, _ = folds_per_split
    fold = F.col("fold")
    split = (
        F.when(fold < n_train, train)
        .when(fold < n_train + n_validation, validation)
        .otherwise(test)
    )
    return assign_stratified_folds(
        vehicles, sum(folds_per_split), keys_from
    ).withColumn("split", split)


def split_vehicles(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``label``, ``study_length``, ``fold`` and ``split`` for each vehicle in ``df`` that has an outcome."""
    studies = get_studies(outcomes)
    return assign_splits(
        studies.join(df.select("vehicle_id").distinct(), "vehicle_id", "left_semi"),
        keys_from=studies,
    )


def in_split(df: DataFrame, split: str) -> DataFrame:
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; choose from {', '.join(SPLITS)}")
    return df.where(F.col("split") == split)


def class_balance(readouts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute class counts and ratios for each split from ``split_vehicles``, including empty splits.

    ``baseline_accuracy`` is the accuracy of predicting every readout as healthy. ``positive_weight`` gives both
    classes the same total weight.
    """
    readout_counts = readouts.groupBy("vehicle_id").agg(
        F.count("*").alias("n_readouts")
    )
    split_counts = (
        vehicles.join(readout_counts, "vehicle_id")
        .groupBy("split")
        .agg(
            F.count("*").alias("n_vehicles"),
            F.sum("label").alias("n_repaired_vehicles"),
            F.expr("sum(n_readouts * (1 - label)) AS n_negative"),
            F.expr("sum(n_readouts * label) AS n_positive"),
        )
    )
    return (
        small_table(vehicles.sparkSession, zip(SPLITS), "split string")
        .join(split_counts, "split", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(n_positive, n_negative + n_positive) AS base_rate",
            "try_divide(n_negative, n_negative + n_positive) AS baseline_accuracy",
            "try_divide(n_negative, n_positive) AS positive_weight",
        )
    )


def class_counts(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def class_weight(n_negative: int, n_positive: int) -> Column:
    """Return a sample weight that balances the classes: 1 for label 0, the negative-to-positive ratio for label 1."""
    return F.when(F.col("label") == 1, n_negative / max(n_positive, 1)).otherwise(1.0)
