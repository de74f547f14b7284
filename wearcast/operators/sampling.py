"""Deterministic hash-based sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(
    df: DataFrame, key: str, n: int, n_rows: int, seed: int
) -> DataFrame:
    """Sample ``n`` of ``n_rows`` rows uniformly without replacement, taking the lowest hashes of the unique ``key``.

    The sample is independent of row order and partitioning. A prefilter reduces the input to slightly more than ``n``
    rows; its margin of ten standard deviations keeps the probability of returning too few rows below 1e-20.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    fraction = (n + 10 * math.sqrt(n) + 100) / max(n_rows, 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash, key).limit(n)
    )
