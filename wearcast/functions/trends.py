"""SQL for rolling statistics over ``lags``: the current value followed by its lagged values, newest first.

Missing inputs are passed as NaN, which propagates through the arithmetic without a null check per term, and NaN results
are returned as null. Each window is computed independently, so rounding error from a spike does not affect later ones.
"""

from collections.abc import Sequence

# A NaN expression that Spark infers as non-nullable.
NAN_SQL = "coalesce(double('NaN'), 0D)"


def rolling_mean_sql(lags: Sequence[str]) -> str:
    return f"nanvl(({' + '.join(reversed(lags))}) / {len(lags)}D, NULL)"


def rolling_std_sql(lags: Sequence[str]) -> str:
    """Return SQL for the sample standard deviation.

    Subtracting the current value preserves precision for large counters and gives exactly 0 for a constant window.
    """
    current, *previous = lags
    offsets = [f"({value} - {current})" for value in previous]
    total = f"({' + '.join(offsets)})"
    sum_of_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
    n = len(lags)
    return f"nanvl(sqrt(({n}D * ({sum_of_squares}) - {total} * {total}) / {n * (n - 1)}D), NULL)"


def delta_sql(lags: Sequence[str]) -> str:
    """Return SQL for the change since the previous readout, regardless of elapsed time."""
    return f"nanvl({lags[0]} - {lags[1]}, NULL)"
