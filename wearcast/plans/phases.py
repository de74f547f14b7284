"""The six pipeline phases from CSV files to reports. Each takes its inputs as arguments and writes to a store.

Related tables are committed atomically, so an interrupted phase leaves their previous versions intact.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import astuple
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.concurrency import concurrently, together
from wearcast.functions.risk import prediction
from wearcast.models import boosting, search
from wearcast.models.attributions import Attributions
from wearcast.models.ensemble import Ensemble
from wearcast.models.examples import Examples
from wearcast.models.release import Release
from wearcast.models.search import SETTINGS_SCHEMA, Budget, Trial
from wearcast.operators import audits, features, metrics, profiling, reports, splits
from wearcast.sources.csv_files import read_csv
from wearcast.sources.shared import checkpointed
from wearcast.sources.store import Store
from wearcast.spec import FLEET

log = logging.getLogger(__name__)

SOURCE_TABLES = ("readouts", "outcomes", "specifications")
METRICS = ("recall", "precision", "pr_auc", "base_rate", "threshold")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in METRICS),
        "best_iter int",
        f"best_params struct<{SETTINGS_SCHEMA}>",
    ]
)


def _transactional(phase: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(phase)
    def run_in_transaction(store: Store, *args, **kwargs) -> DataFrame:
        with store.transaction() as staging_store:
            return phase(staging_store, *args, **kwargs)

    return run_in_transaction


@_transactional
def ingest(store: Store, files: Mapping[str, str]) -> DataFrame:
    """Load each of ``SOURCE_TABLES`` from CSV into a table of the same name; write and return ``table_shapes``."""

    def ingest_table(name: str) -> DataFrame:
        raw_df = read_csv(store.spark, files[name], free_text=name == "specifications")
        written_df = store.write(
            name, _normalize_export(raw_df) if name == "readouts" else raw_df
        )
        return profiling.table_shape(written_df, FLEET.entity, FLEET.time)

    shapes = dict(
        zip(SOURCE_TABLES, concurrently(store.spark, ingest_table, SOURCE_TABLES))
    )
    return _write_summary(store, "table_shapes", profiling.stacked(shapes))


def clean(store: Store, readouts: DataFrame) -> DataFrame:
    """Write the ``worst_gaps`` and ``repeated_readouts`` audit tables and the imputed ``clean_readouts`` table.

    Raises without committing ``clean_readouts`` if any value is still missing after imputation.
    """
    *_, clean_readouts = together(
        store.spark,
        lambda: _write_summary(store, "worst_gaps", audits.worst_gaps(readouts)),
        lambda: store.write("repeated_readouts", audits.repeated_readouts(readouts)),
        lambda: store.write(
            "clean_readouts",
            features.impute_missing(readouts),
            check=profiling.require_complete,
        ),
    )
    return clean_readouts


def build_features(store: Store, clean_readouts: DataFrame) -> DataFrame:
    """Write ``features``: the clean readouts with trend, histogram shape and observation length features."""
    return store.write("features", features.add_features(clean_readouts))


@_transactional
def train(
    store: Store, labelled: DataFrame, vehicles: DataFrame, budget: Budget
) -> DataFrame:
    """Search hyperparameters, refit the best model, tune the threshold on validation data, and evaluate on test data.

    ``vehicles`` comes from ``split_vehicles``, and ``labelled`` holds their features with ``label`` and ``split``.
    Writes the model, ``holdout_vehicles``, ``class_balance``, ``trials``, ``class_report``, the ``metrics`` record and
    ``predictions`` for the validation and test readouts. Returns ``predictions``.
    """
    examples = Examples.of(labelled, FLEET.model_inputs)
    _write_summary(
        store, "class_balance", splits.class_balance(examples.rows, vehicles)
    )

    with boosting.binned(
        examples.in_split("train"), max_bins=budget.max_bins
    ) as train_data:
        trials = search.random_search(
            train_data, examples.in_split("validation").rows, budget
        )
        store.write("trials", search.trial_log(store.spark, trials, budget))
        best_trial = search.best_trial(trials)
        model = search.refit(train_data, best_trial, budget)

    scored_eval_data = model.score(examples.where("split != 'train'").rows)
    scores = checkpointed(
        scored_eval_data.select("readout_id", "vehicle_id", "split", "label", "risk")
    )
    test_counts, threshold = metrics.get_test_counts_and_threshold(scores)
    prediction_columns = {
        "prediction": prediction(F.col("risk"), threshold),
        "threshold": F.lit(threshold),
    }
    *_, predictions = together(
        store.spark,
        lambda: Release(model, splits.in_split(vehicles, "test")).save(store),
        lambda: _write_summary(
            store, "class_report", metrics.class_report(test_counts, threshold)
        ),
        lambda: write_metrics(
            store, metrics.alarm_quality(test_counts, threshold), best_trial
        ),
        lambda: store.write("predictions", scores.withColumns(prediction_columns)),
    )
    return predictions


@_transactional
def explain(store: Store, model: Ensemble, holdout: DataFrame) -> DataFrame:
    """Compute SHAP attributions for ``model`` on its holdout features.

    Writes ``attribution_ranking``, ``attribution_points`` for the ranked features, and ``attribution_waterfall`` for
    the highest-risk readout. Returns ``attribution_ranking``.
    """
    attributions = Attributions.of(
        model, model.score(holdout), keep=[*FLEET.keys, "margin"]
    ).checkpointed()
    ranking = _write_summary(store, "attribution_ranking", attributions.ranking())
    points = attributions.points([row.feature for row in ranking.collect()])
    riskiest_attributions = Attributions(
        model, reports.riskiest_readout(attributions.rows, by="margin")
    )
    together(
        store.spark,
        lambda: store.write(
            "attribution_points",
            points.select("readout_id", "feature", "value", "shap"),
        ),
        lambda: store.write(
            "attribution_waterfall", riskiest_attributions.waterfalls()
        ),
    )
    return ranking


@_transactional
def report(
    store: Store, model: Ensemble, holdout: DataFrame, record: DataFrame | None = None
) -> DataFrame:
    """Score the labelled holdout features and write the fleet report tables.

    Writes ``band_summary``, ``inspection_queue``, ``risk_timelines`` and ``vehicle_report``, plus ``inspection_value``
    and ``metrics_card`` if a metrics ``record`` is provided. Returns ``vehicle_report``.
    """
    scores = checkpointed(model.score(holdout).select(*FLEET.keys, "label", "risk"))
    vehicles = checkpointed(
        reports.vehicle_risk(scores, by=["label"]).withColumnRenamed(
            "n_scores", "n_readouts"
        )
    )
    queue, cohort, _ = together(
        store.spark,
        lambda: store.write("inspection_queue", reports.inspection_queue(vehicles)),
        lambda: checkpointed(reports.timeline_cohort(vehicles)),
        lambda: _write_summary(store, "band_summary", reports.band_summary(vehicles)),
    )
    if record is not None:
        store.write("inspection_value", reports.inspection_value(record))
        _write_summary(store, "metrics_card", reports.metrics_card(record))
    vehicle_report, _ = together(
        store.spark,
        lambda: store.write(
            "vehicle_report", reports.vehicle_report(vehicles, queue, cohort)
        ),
        lambda: store.write(
            "risk_timelines",
            reports.risk_timelines(reports.filter_to_cohort(scores, cohort)),
        ),
    )
    return vehicle_report


def write_metrics(
    store: Store, alarm_metrics: DataFrame, trial: Trial | None = None
) -> None:
    """Write an ``alarm_quality`` result as the ``metrics`` JSON record, with the best search ``trial`` if provided."""
    best_params = (
        F.struct(*map(F.lit, astuple(trial.settings))) if trial else F.lit(None)
    )
    record = alarm_metrics.select(
        *METRICS,
        F.lit(trial.best_iter if trial else None).cast("int").alias("best_iter"),
        best_params.cast(f"struct<{SETTINGS_SCHEMA}>").alias("best_params"),
    )
    store.write_json("metrics", record)


def read_metrics(store: Store) -> DataFrame:
    return store.read_json("metrics", _METRICS_SCHEMA)


def read_current_metrics(store: Store) -> DataFrame | None:
    """Return the store's metrics record, or None if it is missing or belongs to an earlier model in that store."""
    is_current = store.published_together("metrics", "model_nodes") or not store.has(
        "model_nodes"
    )
    return read_metrics(store) if is_current and store.has("metrics") else None


def _normalize_export(raw_df: DataFrame) -> DataFrame:
    """Prefix numeric sensor names such as ``171_0``, add ``readout_id`` if missing, and cast to the expected types."""
    readouts = raw_df.toDF(
        *(f"s{name}" if name[:1].isdigit() else name for name in raw_df.columns)
    )
    if "readout_id" not in readouts.columns:
        readouts = readouts.select(
            F.monotonically_increasing_id().alias("readout_id"), "*"
        )
    # Schema inference reads whole numbers as integers and all-null columns as strings.
    expected_types = {
        "readout_id": "bigint",
        "vehicle_id": "bigint",
        **dict.fromkeys(["time_step", *FLEET.sensors], "double"),
    }
    columns_to_cast = [
        name
        for name, dtype in readouts.dtypes
        if expected_types.get(name, dtype) != dtype
    ]
    return readouts.withColumns(
        {name: F.col(name).cast(expected_types[name]) for name in columns_to_cast}
    )


def _write_summary(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Write a small summary table and log its contents."""
    written_df = store.write(table_name, df)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            table_name,
            written_df.toArrow().to_pandas().to_string(index=False),
        )
    return written_df
