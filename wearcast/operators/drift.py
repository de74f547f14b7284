"""Per-column distribution drift between two tables, measured by the population stability index (PSI)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import double_array
from wearcast.operators.batches import to_column_matrix, sum_over_batches
from wearcast.operators.slices import running_totals
from wearcast.sources.shared import materialised
from wearcast.sources.tables import small_table

N_BINS = 10
# A value must exceed an edge by this relative tolerance, so that rounding error cannot push it into the next bin.
EDGE_TOLERANCE = 1e-9
# Lower bound on a bin's share of the rows, which keeps the logarithm finite.
MIN_SHARE = 1e-4
_N_BANDS = 2000
_SCHEMA = "feature string, n_baseline bigint, n_recent bigint, psi double"


def compute_psi(
    baseline_df: DataFrame, recent_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``psi`` and the non-missing counts ``n_baseline`` and ``n_recent`` for each ``feature`` in ``columns``.

    Bin edges are the exact deciles of the baseline, and missing values get a separate bin. The result is empty if
    either input is empty.
    """
    values = double_array(columns).alias("values")
    n_columns = len(columns)
    packed_df = materialised(baseline_df.select(values))
    edges = exact_bin_edges(packed_df, n_columns)
    baseline_counts = _bin_counts(packed_df, edges)
    recent_counts = _bin_counts(recent_df.select(values), edges)
    if not (baseline_counts.any() and recent_counts.any()):
        return small_table(baseline_df.sparkSession, [], _SCHEMA)
    baseline_shares, recent_shares = (
        np.maximum(counts / counts.sum(axis=1, keepdims=True), MIN_SHARE)
        for counts in (baseline_counts, recent_counts)
    )
    n_non_missing = (
        counts[:, :N_BINS].sum(axis=1).astype(np.int64).tolist()
        for counts in (baseline_counts, recent_counts)
    )
    psi = (
        (recent_shares - baseline_shares) * np.log(recent_shares / baseline_shares)
    ).sum(axis=1)
    return small_table(
        baseline_df.sparkSession, zip(columns, *n_non_missing, psi.tolist()), _SCHEMA
    )


def exact_bin_edges(packed_df: DataFrame, n_columns: int) -> list[list[float]]:
    """Compute exact quantile bin edges for each column packed into the materialised ``values`` arrays.

    Edge ``k`` is the non-missing value at ascending rank ``ceil(k * n / N_BINS)``. A sample splits each column into
    value ranges (bands), and a full count identifies the band containing each edge. Only the distinct values in those
    few bands are shuffled and ranked. The sample affects the shuffle size, never the result.
    """
    sample = (
        packed_df.sample(_N_BANDS / max(packed_df.count(), _N_BANDS), seed=0)
        .toArrow()["values"]
        .combine_chunks()
    )
    band_bounds = [
        np.unique([*values[~np.isnan(values)], np.inf])
        for values in to_column_matrix(sample, n_columns)
    ]
    shape = (n_columns, 1 + max(map(len, band_bounds)))

    def split_into_bands(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each column's sorted values and band boundary offsets. NaNs sort after the last band."""
        for values, upper_bounds in zip(
            np.sort(to_column_matrix(batch["values"], n_columns)), band_bounds
        ):
            yield values, np.append(0, np.searchsorted(values, upper_bounds, "right"))

    def get_band_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [
                offsets.take(np.arange(shape[1]), mode="clip")
                for _, offsets in split_into_bands(batch)
            ]
        )

    edge_positions = []
    target_bands = [set() for _ in range(n_columns)]
    for column_no, offsets in enumerate(
        sum_over_batches(packed_df, get_band_offsets, shape).astype(np.int64)
    ):
        for rank in (
            (np.arange(1, N_BINS) * offsets[-1] + N_BINS - 1) // N_BINS
            if offsets[-1]
            else ()
        ):
            band = int(np.searchsorted(offsets, rank)) - 1
            edge_positions.append((column_no, band, int(rank - offsets[band])))
            target_bands[column_no].add(band)

    def count_band_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            for column_no, (values, offsets) in enumerate(split_into_bands(batch)):
                for band in target_bands[column_no]:
                    distinct_values, counts = np.unique(
                        values[offsets[band] : offsets[band + 1]], return_counts=True
                    )
                    chunks.append(
                        (
                            np.full(len(counts), column_no),
                            np.full(len(counts), band),
                            distinct_values,
                            counts,
                        )
                    )
            yield pa.record_batch(
                [*map(np.concatenate, zip(*chunks))],
                ["column_no", "band", "value", "n"],
            )

    edges = [[] for _ in range(n_columns)]
    if edge_positions:
        key_cols = ["column_no", "band"]
        key_schema = "column_no bigint, band bigint"
        partial_counts_df = packed_df.mapInArrow(
            count_band_values, f"{key_schema}, value double, n bigint"
        )
        value_counts_df = materialised(
            partial_counts_df.groupBy(*key_cols, "value").agg(F.sum("n").alias("n"))
        )
        edges_df = (
            running_totals(
                value_counts_df, key_cols, ["value"], {"through": (F.sum, F.col("n"))}
            )
            .join(
                F.broadcast(
                    small_table(
                        packed_df.sparkSession,
                        edge_positions,
                        f"{key_schema}, position bigint",
                    )
                ),
                key_cols,
            )
            .where("position BETWEEN through - n + 1 AND through")
        )
        for column_no, value in sorted(edges_df.select("column_no", "value").collect()):
            edges[column_no].append(value)
    return edges


def _bin_counts(packed_df: DataFrame, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Count the rows in each bin, for each column packed into ``values``."""

    def count_batch_bins(batch: pa.RecordBatch) -> np.ndarray:
        counts = []
        for values, column_edges in zip(
            to_column_matrix(batch["values"], len(edges)), edges
        ):
            bins = np.full(len(values), len(column_edges), np.int8)
            with np.errstate(invalid="ignore", over="ignore"):
                for edge in column_edges:
                    bins -= values - edge <= EDGE_TOLERANCE * max(1.0, abs(edge))
            counts.append(
                np.bincount(
                    np.where(np.isnan(values), N_BINS, bins), minlength=N_BINS + 1
                )
            )
        return np.array(counts)

    return sum_over_batches(packed_df, count_batch_bins, (len(edges), N_BINS + 1))
