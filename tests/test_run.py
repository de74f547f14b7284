"""End-to-end CLI tests for the pipeline phases, from CSV files to reports."""

import shutil
from pathlib import Path

import pyarrow as pa
import pytest

from tests.helpers import assert_tables_equal, frame, load, run_sql
from wearcast.cli import JOBS, main
from wearcast.models.boosting import BoostingTrainer, TreeSettings
from wearcast.plans import datasets_sql, preparation_sql
from wearcast.plans.phases import SOURCE_TABLES
from wearcast.sources.store import Store


def export_fleet(
    fleet_dir: str, folder: Path, transform_readouts=lambda readouts: readouts
) -> str:
    folder.mkdir()
    for name in SOURCE_TABLES:
        pdf = load(fleet_dir, name).to_pandas()
        (transform_readouts(pdf) if name == "readouts" else pdf).to_csv(
            folder / f"{name}.csv", index=False
        )
    return str(folder)


def get_table_folders(store: Store) -> dict[str, str]:
    return {
        path.name: store.folder(path.name) for path in Path(store.root).glob("[!_]*")
    }


@pytest.fixture(scope="module")
def finished(spark, tiny_fleet, tmp_path_factory) -> Store:
    root = tmp_path_factory.mktemp("run")
    input_dir = export_fleet(tiny_fleet, root / "in")
    assert (
        main(
            [
                "run",
                "--input",
                input_dir,
                "--output",
                str(root / "out"),
                "--trials",
                "2",
                "--max-trees",
                "3",
            ]
        )
        == 0
    )
    return Store(spark, root / "out")


@pytest.fixture
def copy(spark, finished, tmp_path) -> Store:
    return Store(spark, shutil.copytree(finished.root, tmp_path / "out"))


def test_run_writes_all_tables(finished):
    assert set(get_table_folders(finished)) == {
        *(*SOURCE_TABLES, "table_shapes"),
        *("worst_gaps", "repeated_readouts", "clean_readouts", "features"),
        *("class_balance", "trials", "class_report", "metrics", "predictions"),
        *("model_nodes", "model_inputs", "holdout_vehicles"),
        *("attribution_ranking", "attribution_points", "attribution_waterfall"),
        *(
            "band_summary",
            "inspection_queue",
            "risk_timelines",
            "inspection_value",
            "metrics_card",
            "vehicle_report",
        ),
    }


def test_stored_features_and_table_shapes_match_reference(finished, tiny_fleet):
    assert_tables_equal(
        finished.read("features"), run_sql(preparation_sql.FEATURE_TABLE, tiny_fleet)
    )
    for name, *shape in finished.read("table_shapes").collect():
        pdf = load(tiny_fleet, name).to_pandas()
        n_missing = (pdf.isna() | (pdf == "")).to_numpy().sum()
        assert shape == [
            *pdf.shape,
            pdf.vehicle_id.nunique(),
            n_missing,
            "double" if name == "readouts" else None,
        ]


def test_explanations_and_reports_match_test_predictions(finished, tiny_fleet):
    predictions = frame(finished.read("predictions").where("split = 'test'"))
    report = frame(finished.read("vehicle_report")).set_index("vehicle_id").sort_index()
    vehicle_splits = run_sql(datasets_sql.VEHICLE_SPLITS, tiny_fleet).to_pandas()
    assert set(report.index) == set(
        vehicle_splits.vehicle_id[vehicle_splits.split == "test"]
    )
    assert report.mean_risk.tolist() == pytest.approx(
        predictions.groupby("vehicle_id").risk.mean().tolist()
    )
    assert (
        finished.read("risk_timelines").count()
        == report.n_readouts[report.in_timeline].sum()
    )
    assert frame(finished.read("band_summary")).n_vehicles.sum() == len(report)
    assert finished.read("attribution_points").count() == 20 * len(predictions)
    final_risk = (
        finished.read("attribution_waterfall")
        .where("rank = 10")
        .selectExpr("1 / (1 + exp(-running_total))")
    )
    assert final_risk.first()[0] == pytest.approx(predictions.risk.max())


def test_single_phase_leaves_other_tables_unchanged(copy):
    before = get_table_folders(copy)
    features = copy.read("features").toArrow()
    copy.read("features").limit(3).write.parquet(copy.next_folder("features"))
    assert main(["features", "--output", copy.root]) == 0
    assert {
        table
        for table, folder in get_table_folders(copy).items()
        if folder != before[table]
    } == {"features"}
    assert_tables_equal(copy.read("features"), features)


def test_superseded_versions_are_listed_but_not_deleted(copy, capsys):
    old_folder = copy.folder("outcomes")
    copy.write("outcomes", copy.read("outcomes"))
    assert main(["superseded", "--output", copy.root]) == 0
    assert capsys.readouterr().out.split() == [old_folder] and Path(old_folder).exists()


def test_job_accepts_parameters_and_writes_result(spark, tiny_fleet, tmp_path):
    command = [
        "job",
        "inspection_queue",
        "--data",
        tiny_fleet,
        "--output",
        str(tmp_path),
    ]
    assert main([*command, "--set", "length=3"]) == 0
    assert main([*command, "--set", "width=5"]) == 1
    assert Store(spark, tmp_path).read("inspection_queue").count() == 3


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
