"""Histogram statistics. Arguments and results are SQL expressions; ``total`` is the sum of the imputed ``bins``."""

import math
from collections.abc import Sequence

from wearcast.functions.columns import without_codegen

# Share assigned to empty bins when computing entropy, to avoid log(0).
EMPTY_BIN_SHARE = 1e-12


def total_sql(bins: Sequence[str]) -> str:
    return without_codegen(" + ".join(bins))


def mean_index_sql(bins: Sequence[str]) -> str:
    """Return SQL for the weighted mean bin index, or 0 for an empty histogram."""
    weighted_sum = " + ".join(
        f"{index}D * {bin_value}" for index, bin_value in enumerate(bins)
    )
    return f"coalesce(try_divide({weighted_sum}, {total_sql(bins)}), 0D)"


def share_sql(bin_value: str, total: str) -> str:
    """Return SQL for a bin's share of the total, or null for an empty histogram."""
    return f"try_divide({bin_value}, {total})"


def entropy_sql(bins: Sequence[str], total: str) -> str:
    """Return SQL for the Shannon entropy in nats, which measures how evenly usage is distributed across bins."""
    empty_term = f"{EMPTY_BIN_SHARE * math.log(EMPTY_BIN_SHARE)}D"
    shares = (share_sql(bin_value, total) for bin_value in bins)
    return "-" + without_codegen(
        " + ".join(f"coalesce({share} * ln({share}), {empty_term})" for share in shares)
    )


def max_bin_sql(bin_array: str) -> str:
    """Return SQL for the zero-based index of the largest bin. Ties resolve to the lowest index."""
    return f"array_position({bin_array}, array_max({bin_array})) - 1"
