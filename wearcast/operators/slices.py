"""Skew-resistant window functions and joins.

A window sends each group to one task, and a global ranking is a single group. This module samples the keys to find
range boundaries within each skewed group, then partitions rows by group and *slice*, the key range between two
boundaries. State from preceding slices is passed explicitly: per-slice totals for running aggregates, or overlap rows
for trailing windows. The boundaries affect only load balancing, never the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from wearcast.functions.columns import quote_identifiers
from wearcast.functions.search import search_sorted, sorted_array_literal

SLICE = "_slice"
IS_OVERLAP = "_is_lead_in"

SLICE_ROWS_SETTING = "spark.wearcast.sliceRows"
# Bounds everything this module collects or broadcasts: the slice size grows to keep the boundary count within it.
MAX_CUTS = 100_000
_SLICE_ROWS_RANGE = (40_000, 250_000)
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64
# A task can sort this many rows of a few hundred columns several times over without spilling.
_ROWS_PER_TASK = 75_000
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

RunningAggregate = tuple[Callable[[Column], Column], Column]
"""An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column."""

_COMBINE = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class Slices:
    """Range boundaries for rows grouped by ``group`` and sorted ascending by ``order``.

    Attributes:
        cuts: JSON-encoded boundary keys, each marking the start of a slice.
        lead_in_starts: for each boundary, the first key of the overlap copied into the next slice.
        split_groups: IDs of the groups that contain a boundary.
        n_rows: row count of the table used for planning.
        slice_rows: target number of rows per slice.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    key_type: StructType
    cuts: tuple[str, ...] = ()
    lead_in_starts: tuple[str, ...] = ()
    split_groups: frozenset[int | None] = frozenset()
    n_rows: int = 0
    slice_rows: int = _SLICE_ROWS_RANGE[0]

    @classmethod
    def uncut(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "Slices":
        """Create a plan with one slice per group, for groups that are known to be small."""
        return cls(tuple(group), tuple(order), df.select(*group, *order).schema)

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        lead_in: int = 0,
        across_groups: bool = False,
    ) -> "Slices":
        """Compute slice boundaries from the row count and a sample of the key columns of ``df``.

        The boundaries can be reused for any table with a subset of these keys. ``lead_in`` is the number of preceding
        rows that must be visible to each row; it is guaranteed only for tables that keep every key of the groups they
        contain. ``across_groups`` splits the whole table evenly instead of per group, as a global ordering requires.
        """
        keys_df = df.select(*group, *order)
        n_rows = keys_df.count()
        slice_rows = _slice_rows(df.sparkSession, n_rows)
        base_plan = cls(
            tuple(group),
            tuple(order),
            keys_df.schema,
            n_rows=n_rows,
            slice_rows=slice_rows,
        )
        if n_rows <= 2 * slice_rows:
            return base_plan

        # Place a boundary after every `stride` distinct sampled keys. Starting the overlap `lead_in` sampled keys
        # earlier guarantees that it contains at least that many rows.
        stride = max(min(_SAMPLES_PER_SLICE, slice_rows), 2 * lead_in)
        partition_cols = [] if across_groups else group
        key_rank = (
            F.dense_rank().over(
                Window.partitionBy(*partition_cols).orderBy(*group, *order)
            )
            - 1
        )
        boundary_rows = (
            keys_df.sample(min(1.0, stride / slice_rows), seed=0)
            .withColumn("_place", key_rank)
            .where(
                f"_place >= {stride - lead_in} AND (_place + {lead_in}) % {stride} IN (0, {lead_in})"
            )
            .withColumn("_key", F.to_json(F.struct(*group, *order), _EXACT_JSON))
            .groupBy(*partition_cols, F.expr(f"(_place + {lead_in}) DIV {stride}"))
            .agg(
                F.expr(f"max(if(_place % {stride} = 0, _key, NULL)) AS _cut"),
                F.expr("min_by(_key, _place) AS _lead_in_start"),
                F.expr(f"max_by({base_plan._group_id}, _place) AS _group_id"),
            )
            .where("_cut IS NOT NULL")
            .select("_cut", "_lead_in_start", "_group_id")
            .collect()
        )
        if not boundary_rows:
            return base_plan
        boundaries, overlap_starts, split_groups = zip(*boundary_rows)
        return replace(
            base_plan,
            cuts=boundaries,
            lead_in_starts=overlap_starts,
            split_groups=frozenset(split_groups),
        )

    def ungrouped(self) -> "Slices":
        """Return a plan with the same boundaries and a single global group, sorted by ``group`` and then ``order``."""
        return replace(self, group=(), order=(*self.group, *self.order))

    def among(self, groups_df: DataFrame) -> "Slices":
        """Return a plan with the same boundaries, restricted to the groups in ``groups_df``."""
        if not self.split_groups:
            return self
        group_id_rows = (
            groups_df.where(self.is_split())
            .selectExpr(self._group_id)
            .distinct()
            .collect()
        )
        return replace(self, split_groups=frozenset(row[0] for row in group_id_rows))

    def is_split(self) -> Column:
        """Return whether the row's group spans multiple slices. There is at most one such group per boundary."""
        if not self.group:
            return F.lit(True)
        ids = ", ".join(
            f"{group_id}L" for group_id in self.split_groups if group_id is not None
        )
        predicate = f"{self._group_id} IN ({ids})" if ids else "false"
        return F.expr(
            f"{predicate} OR {self._group_id} IS NULL"
            if None in self.split_groups
            else predicate
        )

    def slice_no(self) -> Column:
        """Return the row's slice number. Within a group, numbers are consecutive and follow the sort order."""
        return self._if_split(
            lambda: search_sorted(self._key, self.cuts, self.key_type)
        )

    def first_slice(self) -> Column:
        """Return the first slice number of the row's group."""
        return self._if_split(lambda: self._group_rank(inclusive=False))

    def last_slice(self) -> Column:
        """Return the last slice number of the row's group."""
        return self._if_split(lambda: self._group_rank(inclusive=True))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column."""
        return df.withColumn(SLICE, self.slice_no())

    def assign_with_lead_in(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, and copy the rows just before each boundary into the next slice, flagged by ``IS_OVERLAP``."""
        if not self.split_groups:
            return df.withColumns({SLICE: self.slice_no(), IS_OVERLAP: F.lit(False)})
        in_overlap = (
            F.get(
                sorted_array_literal(self.lead_in_starts, self.key_type), F.col(SLICE)
            )
            <= self._key
        )
        flags = F.when(
            self.is_split() & in_overlap, F.expr("array(false, true)")
        ).otherwise(F.expr("array(false)"))
        exploded_df = self.assign(df).withColumn(IS_OVERLAP, F.explode(flags))
        return exploded_df.withColumn(SLICE, F.expr(f"{SLICE} + int({IS_OVERLAP})"))

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition wide rows by slice into bounded-size partitions, on the keys used by ``join`` and windows.

        The session's shuffle partition count is fixed, so partitions would otherwise grow with the table until sorts spill.
        """
        n_cores = sliced_df.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(self.n_rows / (n_cores * _ROWS_PER_TASK))
        partition_cols = [*self.group, SLICE] if self.split_groups else self.group
        return (
            sliced_df.repartition(n_waves * n_cores, *partition_cols)
            if n_waves > 1
            else sliced_df
        )

    def join(
        self, sliced_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``lookup_df`` (one row per group) to ``sliced_df``, using the slice number as salt."""
        if not self.split_groups:
            return sliced_df.join(lookup_df, list(self.group), how)
        salted_df = lookup_df.withColumn(
            SLICE, F.explode(F.sequence(self.first_slice(), self.last_slice()))
        )
        return sliced_df.join(salted_df, [*self.group, SLICE], how)

    def running(
        self,
        sliced_df: DataFrame,
        aggs: Mapping[str, RunningAggregate],
        include_current: bool = True,
    ) -> DataFrame:
        """Add running aggregates per group, accumulated across its slices."""
        running_window = (
            Window.partitionBy(*self.group, SLICE)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        )
        partial_df = sliced_df.withColumns(
            {
                name: func(value).over(running_window)
                for name, (func, value) in aggs.items()
            }
        )
        if not self.split_groups:
            return partial_df

        prefix_window = (
            Window.partitionBy(*self.group)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = F.struct(
            *(
                func(name).over(prefix_window).alias(name)
                for name, (func, _) in aggs.items()
            )
        )
        # A struct key makes the join null-safe.
        join_key = F.struct(*self.group, SLICE)
        # One row per slice of a split group: at most twice the number of boundaries.
        prefix_df = (
            sliced_df.where(self.is_split())
            .groupBy(*self.group, SLICE)
            .agg(*(func(value).alias(name) for name, (func, value) in aggs.items()))
            .select(join_key.alias("_carried_to"), prefix_aggs.alias("_carried"))
        )
        combined = {
            name: _COMBINE[func](F.col("_carried")[name], F.col(name))
            for name, (func, _) in aggs.items()
        }
        return (
            partial_df.join(
                F.broadcast(prefix_df), join_key == F.col("_carried_to"), "left"
            )
            .withColumns(combined)
            .drop("_carried_to", "_carried")
        )

    @property
    def _key(self) -> Column:
        return F.struct(*self.group, *self.order)

    @property
    def _group_id(self) -> str:
        """SQL for a numeric group ID: a single integer key as is, which allows data skipping, or otherwise a hash."""
        if len(self.group) == 1 and isinstance(self.key_type[0].dataType, IntegralType):
            return quote_identifiers(self.group)
        return f"xxhash64({quote_identifiers(self.group)})" if self.group else "0L"

    def _if_split(self, search: Callable[[], Column]) -> Column:
        """Evaluate ``search`` only for rows in split groups; all other rows skip that cost and get slice 0."""
        if self.group and not self.split_groups:
            return F.lit(0)
        return F.when(self.is_split(), search()).otherwise(0)

    def _group_rank(self, inclusive: bool) -> Column:
        return search_sorted(
            F.struct(*self.group),
            self.cuts,
            self.key_type[: len(self.group)],
            inclusive,
        )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    include_current: bool = True,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``group`` in ascending ``order``; an empty ``group`` means the whole table.

    ``df`` is scanned several times, so it should be materialized or checkpointed. Otherwise, pass a cheap-to-scan
    table containing its keys as ``keys_from``, which is then used to plan the slices.
    """
    slices = Slices.plan(df if keys_from is None else keys_from, group, order)
    return slices.running(slices.assign(df), aggs, include_current).drop(SLICE)


def add_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number per group as column ``name``. See ``running_totals`` for the arguments."""
    numbered_df = running_totals(
        df, group, order, {name: (F.sum, F.lit(1))}, keys_from=keys_from
    )
    return numbered_df.withColumn(name, F.col(name) - 1)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df`` (one row per ``key``) to ``rows``, salting skewed keys by ranges of ``salt_cols``."""
    slices = Slices.plan(rows if keys_from is None else keys_from, [key], salt_cols)
    return slices.join(slices.assign(rows), lookup_df, how).drop(SLICE)


def _slice_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per slice.

    The default is a fraction of a shuffle partition, clamped to be large enough to justify a split and small enough
    to fit in any task. On very large tables, slice size and boundary count grow with the square root of the row count.
    """
    min_rows, max_rows = _SLICE_ROWS_RANGE
    target_rows = n_rows // (
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    default = max(min_rows, min(target_rows, max_rows), 2 * math.isqrt(n_rows))
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default))),
        math.ceil(n_rows / MAX_CUTS),
    )
