"""Copy a fleet dataset, injecting synthetic worst-case skew and dirty data for tests."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import load
from wearcast.spec import FLEET

UNCHANGED_TABLES = (
    "specifications",
    "holdout_vehicles",
    "model_nodes",
    "readout_lines",
)


def write_skewed_fleet(source_dir: str, target_dir: Path) -> None:
    """Write a copy of the fleet tables with hot keys, heavily duplicated rows and randomly missing values."""
    rng = np.random.default_rng(7)
    tables = {name: load(source_dir, name) for name in UNCHANGED_TABLES}
    outcomes = load(source_dir, "outcomes")
    hot_vehicle_id = np.intersect1d(
        tables["holdout_vehicles"]["vehicle_id"], outcomes["vehicle_id"]
    ).max()

    def random_mask(table: pa.Table, fraction: float) -> np.ndarray:
        return rng.random(len(table)) < fraction

    def is_multiple_of_three(table: pa.Table, key: str) -> np.ndarray:
        return table[key].to_numpy() % 3 == 0

    readouts = load(source_dir, "readouts")
    readouts = _set_where(
        readouts,
        "vehicle_id",
        is_multiple_of_three(readouts, "readout_id"),
        hot_vehicle_id,
    )
    readouts = _set_where(
        readouts,
        "time_step",
        is_multiple_of_three(readouts, "readout_id") & random_mask(readouts, 0.4),
        100.0,
    )
    for counter in FLEET.counters:
        readouts = _set_where(
            _set_where(readouts, counter, random_mask(readouts, 0.05), None),
            counter,
            random_mask(readouts, 0.05),
            np.nan,
        )
    is_hot = readouts["vehicle_id"].to_numpy() == hot_vehicle_id
    readouts = _set_where(
        readouts, "s370_0", is_hot | is_multiple_of_three(readouts, "vehicle_id"), None
    )
    readouts = _set_where(readouts, "s309_0", is_hot & random_mask(readouts, 0.7), 5.0)
    tables["readouts"] = _set_where(
        readouts,
        "s666_0",
        is_hot & (np.abs(readouts["time_step"].to_numpy() - 130) < 80),
        None,
    )

    study_length_column = "length_of_study_time_step"
    outcomes = _set_where(
        outcomes, study_length_column, random_mask(outcomes, 0.1), np.nan
    )
    tables["outcomes"] = _set_where(
        outcomes, study_length_column, random_mask(outcomes, 0.1), np.inf
    )

    for name, key in {
        "readout_feed": "message_id",
        "risk_log": "readout_id",
        "outcome_updates": "update_id",
    }.items():
        table = load(source_dir, name)
        tables[name] = _with_duplicate_rows(
            _set_where(
                table, "vehicle_id", is_multiple_of_three(table, key), hot_vehicle_id
            )
        )

    events = load(source_dir, "events")
    events = _set_where(events, "user_id", is_multiple_of_three(events, "event_id"), 1)
    for column, value in [
        ("value", None),
        ("value", np.nan),
        ("value", -np.inf),
        ("user_id", None),
        ("ts", None),
    ]:
        events = _set_where(events, column, random_mask(events, 0.02), value)
    tables["events"] = _with_duplicate_rows(
        pa.concat_tables([events, _set_where(events, "value", True, 3.0)[:500]])
    )

    for name, table in tables.items():
        shuffled = table.take(rng.permutation(len(table)))
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part, row_indices in enumerate(np.array_split(np.arange(len(table)), 3)):
            pq.write_table(
                shuffled.take(row_indices), table_dir / f"part-{part}.parquet"
            )


def _set_where(table: pa.Table, column: str, mask, value) -> pa.Table:
    updated_values = pc.if_else(
        mask, pa.scalar(value, table[column].type), table[column]
    )
    return table.set_column(
        table.schema.get_field_index(column), column, updated_values
    )


def _with_duplicate_rows(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table.take(np.full(len(table) // 2, 1))])
