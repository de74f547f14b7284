"""Column expressions for converting log-odds to risk scores, bands and predictions, and for evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands from highest to lowest, and the exclusive lower bounds of the medium and high bands.
BANDS = ("high", "medium", "low")
BAND_THRESHOLDS = (0.4, 0.7)


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of a binary label. Numerically stable for extreme margins."""
    wrong_class_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def risk_band(
    risk: Column, thresholds: tuple[float, float] = BAND_THRESHOLDS
) -> Column:
    """Return the risk band name. A risk equal to a threshold falls in the lower band."""
    high, medium, low = BANDS
    return (
        F.when(risk > thresholds[1], high)
        .when(risk > thresholds[0], medium)
        .when(risk.isNotNull(), low)
    )


def prediction(risk: Column, threshold: float | None) -> Column:
    """Return 1 if ``risk`` is at or above ``threshold``, 0 if it is below, and null if either is null."""
    return (risk >= F.lit(threshold).cast("double")).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
