"""Imputation and per-entity window features that share a single shuffle and sort."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import quote, quote_identifiers
from wearcast.functions.missing import nan_to_null
from wearcast.functions.trends import (
    NAN_SQL,
    delta_sql,
    rolling_mean_sql,
    rolling_std_sql,
)
from wearcast.operators.medians import long_history_medians
from wearcast.operators.slices import IS_OVERLAP, SLICE, Slices
from wearcast.sources.shared import checkpointed
from wearcast.spec import SeriesSpec, trend_columns


@dataclass(frozen=True)
class Series:
    """Readouts partitioned for per-entity windows. Each step returns a new ``Series``; ``frame`` returns the DataFrame.

    Most histories fit in one slice and use plain window functions. A long history spans multiple slices: its
    trailing windows read overlap rows copied from the previous slice, and its full-history aggregates are computed
    separately and broadcast, one row per split entity.
    """

    spec: SeriesSpec
    slices: Slices
    rows: DataFrame
    long_histories: DataFrame | None

    @staticmethod
    def plan(readouts: DataFrame, spec: SeriesSpec) -> Slices:
        return Slices.plan(readouts, [spec.entity], spec.order, lead_in=spec.window - 1)

    @classmethod
    def of(
        cls,
        readouts: DataFrame,
        spec: SeriesSpec,
        entities: DataFrame | None = None,
        how: str = "inner",
        slices: Slices | None = None,
    ) -> "Series":
        """Build a ``Series`` from ``readouts``, converting NaN counters to null.

        ``entities`` (one row per entity) is joined in the same shuffle: ``how`` is 'inner' to keep only those
        entities, or 'left'. Pass ``slices`` to skip the planning pass when ``readouts`` is expensive to compute.
        """
        slices = slices or cls.plan(readouts, spec)
        readouts = readouts.withColumns(
            {counter: nan_to_null(counter) for counter in spec.counters}
        )
        if entities is not None and how == "inner" and slices.split_groups:
            pruned_slices = slices.among(entities)
            readouts = readouts.where(slices.is_split() == pruned_slices.is_split())
            slices = pruned_slices
        df = slices.spread(slices.assign_with_lead_in(readouts))
        if entities is not None:
            df = slices.join(df, entities, how)
        return cls(
            spec,
            slices,
            df,
            readouts.where(slices.is_split()) if slices.split_groups else None,
        )

    def frame(self) -> DataFrame:
        return self.rows.where(f"NOT {IS_OVERLAP}").drop(SLICE, IS_OVERLAP)

    def fill_counters(self) -> "Series":
        """Impute missing counters with the exact median of the entity's full history, including later readouts.

        A counter that an entity never reports stays null.
        """
        entity = self.spec.entity
        counters = self.spec.counters
        df, fill_exprs = self.rows, [
            self._over_slice(f"percentile({quote(counter)}, 0.5D)")
            for counter in counters
        ]
        if self.long_histories is not None and counters:
            medians = long_history_medians(
                self.long_histories, entity, counters, self.slices.n_rows
            )
            df = df.join(F.broadcast(checkpointed(medians)), entity, "left")
            fill_exprs = [
                f"_medians[{index}], {sql}" for index, sql in enumerate(fill_exprs)
            ]
        imputed = {
            counter: F.expr(f"coalesce({quote(counter)}, {sql})")
            for counter, sql in zip(counters, fill_exprs)
        }
        return replace(self, rows=df.withColumns(imputed).drop("_medians"))

    def with_history_stats(self, **aggregates: str) -> "Series":
        """Add SQL aggregates over the entity's full history, such as ``n="count(*)"``, to each of its readouts."""
        if self.long_histories is None:
            return self._with(
                {
                    name: F.expr(self._over_slice(sql))
                    for name, sql in aggregates.items()
                }
            )
        fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
        stats = self.long_histories.groupBy(self.spec.entity).agg(
            F.expr(f"struct({fields}) AS _stats")
        )
        stat_cols = {
            name: F.expr(f"if(_stats IS NULL, {self._over_slice(sql)}, _stats.{name})")
            for name, sql in aggregates.items()
        }
        joined_df = self.rows.join(F.broadcast(stats), self.spec.entity, "left")
        return replace(self, rows=joined_df.withColumns(stat_cols).drop("_stats"))

    def with_observation_length(self) -> "Series":
        """Add ``readout_count`` and ``mean_time_step``, which describe how long the entity was observed."""
        time = quote(self.spec.time)
        return self.with_history_stats(
            readout_count=f"count({time})", mean_time_step=f"avg({time})"
        )

    def with_readout_no(self) -> "Series":
        """Add ``readout_no``, the zero-based row number within the entity's history."""
        numbered_df = self.slices.running(
            self.rows, {"readout_no": (F.sum, F.expr(f"if({IS_OVERLAP}, 0, 1)"))}
        )
        return replace(
            self, rows=numbered_df.withColumn("readout_no", F.col("readout_no") - 1)
        )

    def with_trends(self, columns: Sequence[str]) -> "Series":
        """Add ``_rolling_mean``, ``_rolling_std`` and ``_delta`` features for each column.

        The rolling statistics are null until a full window of values is present; the delta requires two values.
        """
        lag_names = {
            column: [f"_{column}_lag{lag}" for lag in range(self.spec.window)]
            for column in columns
        }
        current_exprs = []
        lag_exprs = []
        feature_exprs = []
        for column in columns:
            lag_cols = [quote(name) for name in lag_names[column]]
            current_exprs.append(
                f"coalesce({quote(column)}, {NAN_SQL}) AS {lag_cols[0]}"
            )
            for lag in range(1, len(lag_cols)):
                lag_exprs.append(
                    f"lag({lag_cols[0]}, {lag}, {NAN_SQL}) OVER ({self._window}) AS {lag_cols[lag]}"
                )
            statistics = (
                rolling_mean_sql(lag_cols),
                rolling_std_sql(lag_cols),
                delta_sql(lag_cols),
            )
            feature_exprs += [
                f"{sql} AS {quote(name)}"
                for sql, name in zip(statistics, trend_columns([column]))
            ]
        trends_df = (
            self.rows.selectExpr("*", *current_exprs)
            .selectExpr("*", *lag_exprs)
            .selectExpr("*", *feature_exprs)
        )
        return replace(self, rows=trends_df.drop(*itertools.chain(*lag_names.values())))

    def with_rolling(self, **aggregates: str) -> "Series":
        """Add SQL aggregates, such as ``peak="max(x)"``, over each rolling window, including partial windows."""
        over_clause = f"OVER ({self._window} ROWS {self.spec.window - 1} PRECEDING)"
        return self._with(
            {name: F.expr(f"{sql} {over_clause}") for name, sql in aggregates.items()}
        )

    @property
    def _window(self) -> str:
        return f"PARTITION BY {quote_identifiers([self.spec.entity, SLICE])} ORDER BY {quote_identifiers(self.spec.order)}"

    def _over_slice(self, aggregate: str) -> str:
        return f"{aggregate} OVER ({self._window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

    def _with(self, columns: dict[str, Column]) -> "Series":
        return replace(self, rows=self.rows.withColumns(columns))
