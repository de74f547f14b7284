"""Command-line interface for running the full pipeline, a single phase, or a job on the fleet tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wearcast import session
from wearcast.errors import WearcastError
from wearcast.models.search import Budget
from wearcast.plans import (
    datasets,
    evaluation,
    explanation,
    monitoring,
    preparation,
    quality,
    reporting,
    scoring,
    training,
)
from wearcast.plans.phases import SOURCE_TABLES
from wearcast.plans.run import PHASES, run_phases
from wearcast.sources import folders
from wearcast.sources.store import Store
from wearcast.streaming.changelog import list_superseded_folders

log = logging.getLogger("wearcast")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        quality,
        preparation,
        datasets,
        training,
        scoring,
        explanation,
        evaluation,
        reporting,
        monitoring,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except WearcastError as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearcast", description="Predictive maintenance for vehicle fleets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", help="go from CSV files to reports, or resume a stopped run"
    )
    run_parser.add_argument(
        "--from",
        dest="first",
        choices=PHASES,
        default=PHASES[0],
        help="phase to start at",
    )
    run_parser.add_argument(
        "--to",
        dest="last",
        choices=PHASES,
        default=PHASES[-1],
        help="phase to end with",
    )
    _add_run_options(run_parser)
    for phase in PHASES:
        phase_parser = subparsers.add_parser(phase, help=f"run the {phase} phase alone")
        phase_parser.set_defaults(first=phase, last=phase)
        _add_run_options(phase_parser)

    job_parser = subparsers.add_parser(
        "job", help="run one job over a folder of Parquet tables"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see 'wearcast jobs'"
    )
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument(
        "--output", help="folder to store the result in, as a table named after the job"
    )
    job_parser.add_argument(
        "--model",
        help="output folder of a training job, whose model is used instead of 'model_nodes'",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a parameter of the job",
    )
    job_parser.set_defaults(command=_run_job)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of old versions, which may be expired"
    )
    superseded_parser.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", help="folder with readouts.csv, outcomes.csv and specifications.csv"
    )
    for table in SOURCE_TABLES:
        parser.add_argument(
            f"--{table}",
            metavar="PATH",
            help=f"the {table} as CSV, if they lie elsewhere",
        )
    parser.add_argument("--output", required=True, help="folder of the stored tables")
    parser.add_argument(
        "--trials",
        type=int,
        default=Budget.n_trials,
        help="settings to try (default: %(default)s)",
    )
    parser.add_argument(
        "--max-trees",
        type=int,
        default=Budget.max_trees,
        help="per trial (default: %(default)s)",
    )
    parser.add_argument(
        "--patience",
        type=int,
        default=Budget.patience,
        help="in trees (default: %(default)s)",
    )
    parser.add_argument(
        "--max-bins",
        type=int,
        default=Budget.max_bins,
        help="per input (default: %(default)s)",
    )
    parser.add_argument(
        "--allow-stale",
        action="store_true",
        help="accept inputs older than their own sources",
    )
    parser.set_defaults(command=_run_phases)


def _run_phases(arguments: argparse.Namespace) -> None:
    run_phases(
        _get_spark(),
        arguments.input,
        arguments.output,
        arguments.first,
        arguments.last,
        Budget(
            arguments.trials,
            arguments.max_trees,
            arguments.patience,
            arguments.max_bins,
        ),
        files={
            table: path
            for table in SOURCE_TABLES
            if (path := getattr(arguments, table))
        },
        allow_stale=arguments.allow_stale,
    )


def _run_job(arguments: argparse.Namespace) -> None:
    spark, job = _get_spark(), JOBS[arguments.name]
    options = _parse_settings(job, arguments.set)
    if "out_dir" in _get_defaults(job):
        options["out_dir"] = arguments.output
    if arguments.model:
        if "model_dir" not in _get_defaults(job):
            raise WearcastError(f"{arguments.name} applies no stored model")
        options["model_dir"] = arguments.model
    result = job(spark, arguments.data, **options)
    if arguments.output:
        result = Store(spark, arguments.output).write(arguments.name, result)
    result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        settings = (
            f"[{parameter}={default}]"
            for parameter, default in _get_configurable_defaults(
                _get_defaults(job)
            ).items()
        )
        print(f"{name:28}", job.__doc__.splitlines()[0], *settings)


def _list_superseded(arguments: argparse.Namespace) -> None:
    spark, root = _get_spark(), arguments.output
    stream_folders = (
        path
        for name in folders.list_children(spark, root)
        for path in list_superseded_folders(spark, f"{root}/{name}")
    )
    for folder in (*Store(spark, root).superseded(), *stream_folders):
        print(folder)


def _get_defaults(job: Callable) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }


def _get_configurable_defaults(defaults: Mapping[str, object]) -> dict[str, object]:
    """Return the numeric and tuple entries of ``defaults``, including those nested in dataclasses."""
    configurable = {}
    for name, default in defaults.items():
        if is_dataclass(default):
            configurable |= _get_configurable_defaults(vars(default))
        elif isinstance(default, int | float | tuple):
            configurable[name] = default
    return configurable


def _parse_overrides(
    defaults: Mapping[str, object], raw_values: Mapping[str, str]
) -> dict[str, object]:
    """Cast ``raw_values`` to the types of the configurable defaults they override. Tuples are comma-separated."""
    overrides = {}
    for name, default in defaults.items():
        if is_dataclass(default):
            overrides[name] = replace(
                default, **_parse_overrides(vars(default), raw_values)
            )
        elif name in raw_values and isinstance(default, tuple):
            overrides[name] = tuple(
                map(type(default[0]) if default else str, raw_values[name].split(","))
            )
        elif name in raw_values:
            overrides[name] = type(default)(raw_values[name])
    return overrides


def _parse_settings(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    raw_values = dict(setting.partition("=")[::2] for setting in settings)
    configurable = _get_configurable_defaults(_get_defaults(job))
    if unknown := raw_values.keys() - configurable.keys():
        raise WearcastError(
            f"cannot set {', '.join(sorted(unknown))}; the job's parameters are {configurable}"
        )
    try:
        return _parse_overrides(_get_defaults(job), raw_values)
    except ValueError as error:
        raise WearcastError(f"cannot set {' '.join(settings)}: {error}") from None


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session.builder().getOrCreate()
