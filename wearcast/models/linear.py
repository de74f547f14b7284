"""Logistic regression baseline for checking whether boosted trees justify their cost."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import double_array
from wearcast.models.boosting import balancing_weight
from wearcast.operators.splits import class_counts
from wearcast.sources.shared import checkpointed


def fit_logistic(
    train_df: DataFrame, inputs: Sequence[str], l2_penalty: float = 0.005
) -> dict[str, float]:
    """Fit a class-weighted logistic regression on standardised ``inputs``; return its coefficients and ``intercept``.

    Minimises the weighted mean log-loss plus ``l2_penalty`` times the sum of the squared input coefficients.
    Inputs must have no missing values. Constant inputs are standardised to 0.
    """
    train_df = checkpointed(train_df.select("label", *inputs))
    weight = balancing_weight(*class_counts(train_df))
    summary = Summarizer.metrics("mean", "std", "min", "max").summary(
        array_to_vector(double_array(inputs))
    )
    standardised_cols = [
        (
            (F.col(name) - float(mean)) / float(std)
            if min_value < max_value
            else F.lit(0.0)
        )
        for name, mean, std, min_value, max_value in zip(
            inputs, *train_df.select(summary).first()[0]
        )
    ]
    vectors_df = train_df.select(
        "label",
        weight.alias("weight"),
        array_to_vector(F.array(*standardised_cols)).alias("features"),
    )
    # MLlib penalises half the sum of squares.
    estimator = LogisticRegression(
        weightCol="weight", regParam=2 * l2_penalty, standardization=False, tol=1e-12
    )
    model = estimator.fit(vectors_df)
    return {
        **dict(zip(inputs, model.coefficients.toArray().tolist())),
        "intercept": model.intercept,
    }
