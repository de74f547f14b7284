"""Operators for histograms stored as one column per bin.

Spark copies rows field by field in every operator and disables whole-stage codegen above 100 fields. Bins are
therefore *packed* into one array per histogram family for shuffles, joins and windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import name_array, quote
from wearcast.functions.histograms import (
    entropy_sql,
    max_bin_sql,
    mean_index_sql,
    share_sql,
    total_sql,
)
from wearcast.functions.missing import filled_sql
from wearcast.operators.keys import latest_per_key
from wearcast.spec import FLEET, SeriesSpec


def pack_bins(readouts: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Pack each family's bins into an array and add its ``_mean_index``. Missing bins mean no counts and become 0."""
    bin_columns = set(spec.bins)
    select_exprs = [quote(name) for name in readouts.columns if name not in bin_columns]
    for family in spec.histograms:
        bin_exprs = [filled_sql(column, 0.0) for column in spec.bins_of(family)]
        select_exprs += [
            f"array({', '.join(bin_exprs)}) AS {_bins_column(family)}",
            f"{total_sql(bin_exprs)} AS {_total_column(family)}",
            f"{mean_index_sql(bin_exprs)} AS {quote(f'{family}_mean_index')}",
        ]
    return readouts.selectExpr(*select_exprs)


def keep_bins_where(packed: DataFrame, spec: SeriesSpec, condition: str) -> DataFrame:
    """Set the bin arrays to null in rows that do not match the SQL ``condition``, leaving ``_mean_index`` unchanged."""
    return packed.withColumns(
        {
            f"_{family}_bins": F.expr(f"if({condition}, {_bins_column(family)}, NULL)")
            for family in spec.histograms
        }
    )


def unpack_bins(
    packed: DataFrame, spec: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from a packed DataFrame, deriving individual bins, ``_entropy`` and ``_max_bin`` as needed."""
    derived_exprs = {}
    for family in spec.histograms:
        bin_exprs = {
            column: f"get({_bins_column(family)}, {i})"
            for i, column in enumerate(spec.bins_of(family))
        }
        derived_exprs |= bin_exprs
        derived_exprs[f"{family}_entropy"] = entropy_sql(
            list(bin_exprs.values()), _total_column(family)
        )
        derived_exprs[f"{family}_max_bin"] = max_bin_sql(_bins_column(family))
    return packed.selectExpr(
        *(
            f"{derived_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in columns
        )
    )


def shapes(readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Return the keys and each histogram's centre (``_mean_index``), spread (``_entropy``) and mode (``_max_bin``)."""
    return unpack_bins(pack_bins(readouts, spec), spec, [*spec.keys, *spec.shapes])


def compute_bin_shares(readouts: DataFrame, spec: SeriesSpec = FLEET) -> DataFrame:
    """Return the keys and a ``_shares`` array per family: each bin's share of the total, or all zeros if empty."""
    share_exprs = (
        f"transform({_bins_column(family)}, amount -> coalesce({share_sql('amount', _total_column(family))}, 0D)) "
        f"AS {quote(f'{family}_shares')}"
        for family in spec.histograms
    )
    return pack_bins(readouts, spec).selectExpr(*map(quote, spec.keys), *share_exprs)


def profile_by_label(
    readouts: DataFrame, labels: DataFrame, spec: SeriesSpec = FLEET
) -> DataFrame:
    """Compute the mean share of each bin per label, using each labelled entity's latest readout.

    Histograms are cumulative, so the latest readout covers lifetime usage. Empty histograms are excluded.
    """
    latest = latest_per_key(pack_bins(readouts, spec), [spec.entity], spec.order).join(
        labels, spec.entity
    )
    family_structs = ", ".join(
        f"struct({family_no} AS family_no, {_bins_column(family)} AS bins, {_total_column(family)} AS total, "
        f"{max_bin_sql(_bins_column(family))} AS max_bin)"
        for family_no, family in enumerate(spec.histograms)
    )
    return (
        latest.selectExpr("label", f"inline(array({family_structs}))")
        .where("total != 0")
        .selectExpr(
            "label",
            "family_no",
            "total",
            "max_bin",
            "posexplode(bins) AS (bin_no, amount)",
        )
        .groupBy(
            "label",
            name_array(spec.histograms)[F.col("family_no")].alias("family"),
            "bin_no",
        )
        .agg(
            F.count("*").alias("n_vehicles"),
            F.expr(f"avg({share_sql('amount', 'total')}) AS mean_share"),
            F.expr("count_if(bin_no = max_bin) AS n_max_bin"),
        )
    )


def _bins_column(family: str) -> str:
    return quote(f"_{family}_bins")


def _total_column(family: str) -> str:
    return quote(f"_{family}_total")
