"""Streams end with the batch answer, whatever the order of arrival and wherever they are stopped."""

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_tables_equal, load, rows, run_sql, create_df
from wearcast.operators import alarms
from wearcast.plans import monitoring, monitoring_sql
from wearcast.spec import FLEET
from wearcast.streaming import buckets, changelog
from wearcast.streaming.buckets import Buckets
from wearcast.streaming.live import LiveTable

STREAM_REFERENCE_SQL = {
    monitoring.stream_missing_monitor: monitoring_sql.DAILY_SENSOR_GAPS,
    monitoring.stream_counter_trends: monitoring_sql.FEED_COUNTER_TRENDS,
    monitoring.stream_score_readouts: monitoring_sql.FEED_SCORES,
    monitoring.stream_vehicle_risk: monitoring_sql.CURRENT_VEHICLE_RISK,
    monitoring.stream_alarm_precision: monitoring_sql.WEEKLY_ALARM_PRECISION,
    monitoring.stream_alarm_episodes: monitoring_sql.ALARM_EPISODES,
    monitoring.stream_alarm_repair_match: monitoring_sql.ALARMS_BEFORE_REPAIRS,
}
ALARMS_SCHEMA = (
    "readout_id bigint, vehicle_id bigint, scored_at timestamp_ntz, risk double"
)
REPAIRS_SCHEMA = "update_id bigint, vehicle_id bigint, reported_at timestamp_ntz"
# A time that the session's zone skips for daylight saving.
START = datetime(2025, 3, 9, 2, 30)
ONE_MICROSECOND = timedelta(microseconds=1)


def write_micro_batch(folder, name: str, part: int, delivery: pa.Table) -> None:
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(delivery, folder / f"{name}.parquet" / f"part-{part}.parquet")


@pytest.mark.parametrize("job", STREAM_REFERENCE_SQL, ids=lambda job: job.__name__)
def test_shuffled_deliveries_with_copies_and_a_crash(
    spark, small_fleet, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(changelog, "BATCHES_PER_SNAPSHOT", 2)
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    for name in ("readouts", "outcomes", "model_nodes"):
        write_micro_batch(data_dir, name, 0, load(small_fleet, name))

    def deliver_share(part: int, start: float, end: float) -> None:
        for name in ("readout_feed", "risk_log", "outcome_updates"):
            whole = load(small_fleet, name)
            ticket = np.random.default_rng(1).random(len(whole))
            write_micro_batch(
                data_dir, name, part, whole.filter((start <= ticket) & (ticket < end))
            )

    def crash_after_writing(live: LiveTable):
        def on_batch(batch, batch_id):
            live.on_batch(batch, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        replace(live, on_batch=on_batch).start(availableNow=True).awaitTermination()

    deliver_share(0, 0.0, 0.6)
    job(spark, data_dir, out_dir)

    deliver_share(1, 0.5, 0.95)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the batch was committed"
    ):
        patch.setattr(LiveTable, "catch_up", crash_after_writing)
        job(spark, data_dir, out_dir)

    deliver_share(2, 0.93, 1.0)
    assert_tables_equal(
        job(spark, data_dir, out_dir), run_sql(STREAM_REFERENCE_SQL[job], data_dir)
    )


def test_a_snapshot_stands_in_for_earlier_batches_and_survives_a_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "BATCHES_PER_SNAPSHOT", 2)
    log = changelog.ChangeLog(spark, f"{tmp_path}/log", "key int, value int", ["key"])
    for batch_id, changes in [
        (0, [(1, 0), (2, 0)]),
        (1, [(1, 1)]),
        (2, [(2, 2)]),
        (2, [(2, 2)]),
    ]:
        log.append(create_df(spark, "key int, value int", changes), batch_id)
    assert rows(log.changes(before=2)) == [(1, 1, 1), (2, 0, 0)]
    assert rows(log.current()) == [(1, 1), (2, 2)]


def test_snapshots_wait_for_enough_changes_and_name_what_they_supersede(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "BATCHES_PER_SNAPSHOT", 1)
    log = changelog.ChangeLog(
        spark,
        f"{tmp_path}/log",
        "vehicle_id bigint",
        ["vehicle_id"],
        buckets=Buckets(2),
    )
    for batch_id, n_changes in enumerate([20, 0, 3, 3, 1]):
        log.append(spark.range(n_changes).toDF("vehicle_id"), batch_id)
    assert sorted(path.name for path in (tmp_path / "log_snapshots").iterdir()) == [
        "before_1",
        "before_4",
    ]
    expired = [*(f"log/batch_id={no}" for no in range(4)), "log_snapshots/before_1"]
    assert changelog.list_superseded_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/{name}" for name in expired
    ]
    assert log.current().count() == 20


@pytest.mark.parametrize("max_named", [0, 1000])
@pytest.mark.parametrize(
    ("job", "source", "changes"),
    [
        (
            monitoring.stream_score_readouts,
            "readout_feed",
            {"message_id": -1, "time_step": 1.5},
        ),
        (
            monitoring.stream_counter_trends,
            "readout_feed",
            {"message_id": -1, "time_step": 1.5},
        ),
        (
            monitoring.stream_alarm_episodes,
            "risk_log",
            {"readout_id": -1, "risk": 0.99},
        ),
    ],
    ids=["scores", "trends", "episodes"],
)
def test_a_batch_of_one_vehicle_reads_only_its_bucket(
    spark, tiny_fleet, tmp_path, monkeypatch, job, source, changes, max_named
):
    monkeypatch.setattr(buckets, "_MAX_NAMED_VEHICLES", max_named)
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    for name in ("readouts", "model_nodes", source):
        write_micro_batch(data_dir, name, 0, load(tiny_fleet, name))
    job(spark, data_dir, out_dir)

    earlier = load(tiny_fleet, source)
    write_micro_batch(
        data_dir,
        source,
        1,
        pa.Table.from_pylist([earlier[:1].to_pylist()[0] | changes], earlier.schema),
    )
    layout = Buckets.of_folder(spark, str(next(out_dir.iterdir())))
    own = (
        layout.lay_out(
            create_df(spark, "vehicle_id bigint", [[earlier["vehicle_id"][0].as_py()]])
        )
        .first()
        .bucket
    )
    foreign = [
        path
        for path in out_dir.rglob("bucket=*/*.parquet")
        if path.parent.name != f"bucket={own}"
    ]
    contents = {path: path.read_bytes() for path in foreign}
    assert contents
    # Damage made up for the test: opening any file of another bucket now fails.
    for path in foreign:
        path.write_bytes(b"no longer Parquet")
    job(spark, data_dir, out_dir)
    for path, content in contents.items():
        path.write_bytes(content)
    assert_tables_equal(
        job(spark, data_dir, out_dir), run_sql(STREAM_REFERENCE_SQL[job], data_dir)
    )


def test_a_late_message_rewrites_only_the_windows_that_hold_it(spark, tmp_path):
    def messages(times) -> pa.Table:
        keys = [
            {
                "message_id": int(2 * t),
                "vehicle_id": 1,
                "time_step": float(t),
                "sent_at": START,
            }
            for t in times
        ]
        return pa.Table.from_pylist(
            [{**key, **dict.fromkeys(FLEET.counters, key["time_step"])} for key in keys]
        )

    for part, times in enumerate([range(20), [10.5, 3]]):
        write_micro_batch(tmp_path, "readout_feed", part, messages(times))
        monitoring.stream_counter_trends(spark, tmp_path, tmp_path / "out")
    revised = spark.read.parquet(
        f"{tmp_path}/out/live_counter_trends/trends/batch_id=1"
    )
    assert rows(revised.select("time_step", "s100_0_rolling_mean")) == [
        (10.5, 8.9),
        (11, 9.7),
        (12, 10.5),
        (13, 11.3),
        (14, 12.1),
    ]


def test_an_episode_ends_only_after_more_than_the_gap(spark):
    gap = timedelta(days=14)
    times = [START, START, START + gap, START + 2 * gap + ONE_MICROSECOND]
    raised = create_df(
        spark,
        ALARMS_SCHEMA,
        [(no, 1, at, 0.9 - no / 100) for no, at in enumerate(times)],
    )
    episodes = alarms.sessionize_bursts(alarms.aggregate_bursts(raised, 14), 14)
    assert rows(episodes) == [
        (1, times[0], times[2], 3, 0.9),
        (1, times[3], times[3], 1, 0.87),
    ]


def test_the_look_back_includes_both_ends_wherever_the_blocks_fall(spark, slice_rows):
    slice_rows(10)
    midnight = START.replace(hour=0, minute=0)
    lookback = timedelta(days=3)
    times = [
        midnight + timedelta(hours=12 * step) + shift * ONE_MICROSECOND
        for step in range(16)
        for shift in (-1, 0, 0, 1)
    ]
    raised = [(no, 1, at, 0.7 + no * 7 % 30 / 100) for no, at in enumerate(times[5:])]
    repairs = create_df(
        spark, REPAIRS_SCHEMA, [(no, 1, at) for no, at in enumerate(times)]
    )
    matched = alarms.alarms_before_repairs(
        alarms.union_events(create_df(spark, ALARMS_SCHEMA, raised), repairs), 3
    )

    expected = []
    for no, at in enumerate(times):
        before = [
            (scored_at, risk)
            for _, _, scored_at, risk in raised
            if at - lookback <= scored_at <= at
        ]
        first, highest = (
            (min(before)[0], max(risk for _, risk in before))
            if before
            else (None, None)
        )
        expected.append((no, 1, at, len(before), first, highest))
    assert rows(matched) == expected
