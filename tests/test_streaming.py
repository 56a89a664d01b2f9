"""Tests for streaming jobs: late data, restarts, and crashes between a micro-batch's writes.

All test data is synthetic; invalid timestamps are intentional.
"""

import time
from contextlib import contextmanager
from functools import partial
from unittest.mock import patch

import pytest

from rotorwatch import schema
from rotorwatch.jobs.scoring import score_pending
from rotorwatch.plans.features import ComputedFeature
from rotorwatch.queries.streams import live_ingest_with_scoring
from rotorwatch.schema import FEATURES
from rotorwatch.session import create_small_dataframe
from rotorwatch.settings import SECOND
from rotorwatch.sources.logs import Quarantine
from rotorwatch.sources.store import PredictionTable, SensorStore
from rotorwatch.sources.tables import Table, publish
from rotorwatch.streaming import alerts, dashboards, faults, ingest, scoring, state
from tests.awkward_fleet import write_table
from tests.support import at, crash_before_commit, rows, make_scada_line


class StreamingHarness:
    """Write input files to a landing directory and run the streaming job that reads them."""

    def __init__(self, landing, ddl, start_job):
        self.landing = landing
        self.ddl = ddl
        self.start_job = start_job
        landing.mkdir(exist_ok=True)

    def deliver(self, *records):
        file_index = len(list(self.landing.iterdir()))
        write_table(self.landing / "_next", self.ddl, list(records))
        (self.landing / "_next").rename(self.landing / f"{file_index}.parquet")

    def run(self, *records):
        """Write any given records, then run the job from its checkpoint to completion."""
        if records:
            self.deliver(*records)
        self.start_job().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    def make_harness(job, ddl, *inputs):
        paths = tmp_path / "landing", *inputs, tmp_path / "table", tmp_path / "progress"
        return StreamingHarness(paths[0], ddl, partial(job, spark, *paths, every=None))

    return make_harness


@contextmanager
def crash_after_commit(path):
    """Simulate a crash after a commit to the table at `path`, before the micro-batch completes."""
    original_append = Table.append

    def append_and_crash(table, *args):
        original_append(table, *args)
        if table.folder.path == str(path):
            raise OSError("simulated crash")

    with patch.object(Table, "append", append_and_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


parametrize_crashes = pytest.mark.parametrize(
    "crash", [crash_before_commit, crash_after_commit]
)


def fault(line_id, time_of_day):
    return (line_id, 1, f"2014-06-01 {time_of_day}:00", "F1")


def reading(line_id, time_of_day, wind=1.0):
    return make_scada_line(line_id, f"6/1/2014 {time_of_day}", wind)


def read_wind_values(store):
    return rows(store.read_sensors(FEATURES[:1]), "ts", "num_value")


@parametrize_crashes
def test_ingest_keeps_first_values_and_late_rows_after_crash(spark, tmp_path, crash):
    paths = [tmp_path / name for name in ("landing", "store", "quarantine", "progress")]
    stream = StreamingHarness(
        paths[0], schema.SCADA_LOG_SCHEMA, partial(ingest.ingest_stream, spark, *paths)
    )
    stream.run(reading(1, "9:00", None))
    with crash(tmp_path / "store"):
        stream.run(
            reading(2, "9:00", 2.0), reading(3, "0:00", 3.0), reading(4, "24:00")
        )
    stream.run()
    assert read_wind_values(SensorStore(spark, paths[1])) == [
        (at("00:00"), 3.0),
        (at("09:00"), None),
    ]
    assert rows(Quarantine(spark, paths[2]).read(), "line_id") == [(4,)]


def test_backlog_is_split_into_loads_and_deduplicated_by_lowest_line_id(
    spark, tmp_path
):
    paths = [tmp_path / name for name in ("landing", "store", "quarantine", "progress")]
    start_job = partial(ingest.ingest_stream, spark, *paths, lines_per_step=2)
    stream = StreamingHarness(paths[0], schema.SCADA_LOG_SCHEMA, start_job)
    store = SensorStore(spark, paths[1])
    stream.deliver(
        reading(5, "0:00", 5.0), reading(4, "0:10", 4.0), reading(6, "0:20", 6.0)
    )
    stream.run(reading(3, "0:10", 3.0), reading(1, "0:00", 1.0))
    assert store.next_load() == 3
    assert [wind for _, wind in read_wind_values(store)] == [1.0, 3.0, 6.0]


def test_restart_does_not_repeat_backfill(spark, tmp_path):
    history_path = tmp_path / "history.parquet"
    write_table(
        history_path,
        schema.SCADA_LOG_SCHEMA,
        [reading(1, "0:00", 1.0), reading(2, "0:10", 2.0)],
    )
    paths = [tmp_path / name for name in ("landing", "store", "quarantine", "progress")]
    start_job = partial(ingest.backfill_and_stream, spark, history_path)
    stream = StreamingHarness(
        paths[0], schema.SCADA_LOG_SCHEMA, partial(start_job, "2014.06.01", *paths)
    )
    stream.run(reading(1, "0:00", 1.0), reading(2, "0:10", 2.0))

    write_table(history_path, schema.SCADA_LOG_SCHEMA, [])
    stream.run(reading(3, "0:20", 3.0))
    store = SensorStore(spark, paths[1])
    store.compact()
    report = ingest.cutover_report(store, "2014.06.01").where(
        f"sensor = '{FEATURES[0]}'"
    )
    assert rows(report, "phase", "records", "value_sum") == [
        ("backfill", 1, 1.0),
        ("live", 2, 5.0),
    ]

    with pytest.raises(ValueError, match="belongs to a backfill"):
        start_job("2014.07.01", *paths)
    with pytest.raises(ValueError, match="must be a date"):
        start_job("01.06.2014", *paths)


@parametrize_crashes
def test_late_fault_merges_two_episodes(spark, tmp_path, feed, crash):
    stream = feed(faults.track_episodes, schema.FAULT_LOG_SCHEMA)
    table = faults.episode_table(spark, tmp_path / "table")
    stream.run(fault(1, "02:00"), fault(2, "14:00"))
    assert table.read().count() == 2
    with crash(tmp_path / "table"):
        stream.run(fault(2, "14:00"), fault(3, "08:00"), fault(4, "01:00"))
    stream.run()
    assert rows(table.read()) == [(1, at("01:00"), at("14:00"), 4)]


def test_episodes_handle_boundary_timestamps(spark, tmp_path, feed):
    stream = feed(faults.track_episodes, schema.FAULT_LOG_SCHEMA)
    stream.run((1, 1, "0001-01-01 00:00:00", "F1"), (2, 1, "9999-12-31 23:00:00", "F1"))
    stream.run((3, 1, "0001-01-01 01:00:00", "F1"))
    assert rows(
        faults.episode_table(spark, tmp_path / "table").read(), "end_ts", "messages"
    ) == [
        (at("01:00", "0001-01-01"), 2),
        (at("23:00", "9999-12-31"), 1),
    ]


def test_stream_without_input_produces_empty_table(spark, tmp_path, feed):
    feed(faults.track_episodes, schema.FAULT_LOG_SCHEMA).run()
    assert faults.episode_table(spark, tmp_path / "table").read().count() == 0


def test_stream_resumes_after_table_compaction(spark, tmp_path, feed):
    stream = feed(faults.track_episodes, schema.FAULT_LOG_SCHEMA)
    table = faults.episode_table(spark, tmp_path / "table")
    stream.run(fault(1, "02:00"))
    stream.run(fault(2, "01:00"))
    stream.run(fault(3, "25:00"))
    table.compact()
    stream.run(fault(4, "03:00"))
    assert rows(table.read()) == [(1, at("01:00"), at("03:00"), 3)]

    with pytest.raises(Exception, match="does not belong"):
        faults.track_episodes(
            spark, stream.landing, tmp_path / "table", tmp_path / "other"
        ).awaitTermination()


@parametrize_crashes
def test_readings_join_faults_regardless_of_arrival_order(spark, tmp_path, feed, crash):
    reading_stream = feed(
        faults.match_readings, schema.SCADA_LOG_SCHEMA, tmp_path / "alarms"
    )
    fault_stream = StreamingHarness(
        tmp_path / "alarms", schema.FAULT_LOG_SCHEMA, reading_stream.start_job
    )
    reading_stream.deliver(
        make_scada_line(1, "5/31/2014 23:30", 1.0),
        make_scada_line(2, "5/31/2014 23:29"),
    )
    fault_stream.run(fault(1, "12:00"))
    reading_stream.deliver(
        make_scada_line(3, "5/31/2014 23:30", 9.0),
        reading(4, "12:00", 4.0),
        reading(5, "12:01"),
    )
    with crash(tmp_path / "table"):
        fault_stream.run(fault(2, "00:30"), fault(3, "12:00"))
    fault_stream.run()
    matches = faults.match_table(spark, tmp_path / "table").read()
    assert rows(matches, "fault_tick", FEATURES[0]) == [
        (at("00:30"), 1.0),
        (at("12:00"), 4.0),
    ]


@parametrize_crashes
def test_late_status_is_counted_without_overwriting_latest(
    spark, tmp_path, feed, crash
):
    stream = feed(dashboards.track_status, schema.STATUS_LOG_SCHEMA)
    stream.run((1, 1, "1/6/2014 9:00:00", None, 0, "newest"))
    with crash(tmp_path / "table"):
        stream.run((2, 1, "1/6/2014 8:00:00", 5, 5, "late"))
    stream.run()
    stream.run((3, 1, "1/6/2014 7:00:00", 6, 6, "later still"))
    table = dashboards.status_table(spark, tmp_path / "table")
    assert rows(table.read()) == [(1, at("09:00"), 1, None, 0, "newest", 3)]


@parametrize_crashes
def test_hourly_stats_update_is_idempotent_on_batch_replay(
    spark, tmp_path, feed, crash
):
    stream = feed(dashboards.track_hours, schema.RECORDS_SCHEMA)
    stream.run(
        (1, FEATURES[0], at("09:10"), 1.0, None),
        (1, FEATURES[0], at("10:00"), None, None),
    )
    with crash(tmp_path / "table"):
        stream.run((1, FEATURES[0], at("09:59:59"), 4.0, None))
    stream.run()
    hourly_stats = dashboards.hourly_stats_table(spark, tmp_path / "table").read()
    assert rows(
        hourly_stats,
        "hour_start",
        "records",
        "missing",
        "min_value",
        "mean_value",
        "max_value",
    ) == [
        (at("09:00"), 2, 0, 1.0, 2.5, 4.0),
        (at("10:00"), 1, 1, None, None, None),
    ]


@parametrize_crashes
def test_alert_stays_open_across_batches_without_its_turbine(
    spark, tmp_path, feed, crash
):
    stream = feed(alerts.track_alerts, schema.PREDICTIONS_SCHEMA)
    stream.run((1, at("00:00"), 0.5), (1, at("00:10"), None))
    with crash(tmp_path / "table"):
        stream.run((2, at("00:00"), 0.1))
    stream.run()
    stream.run((1, at("20:00"), 0.9), (1, at("20:10"), 0.4), (1, at("20:20"), 0.6))
    assert rows(alerts.alert_table(spark, tmp_path / "table").read()) == [
        (1, at("00:00"), at("20:00"), 2, 0.9, False),
        (1, at("20:20"), at("20:20"), 1, 0.6, True),
    ]


def test_alert_table_auto_compaction_handles_batch_replay(spark, tmp_path, feed):
    stream = feed(alerts.track_alerts, schema.PREDICTIONS_SCHEMA)
    table = alerts.alert_table(spark, tmp_path / "table")
    original_compact = state.RevisedTable.compact

    def compact_and_crash(self):
        original_compact(self)
        raise OSError("simulated crash")

    with patch.object(state, "BATCHES_PER_COMPACTION", 3):
        for hour in range(3):
            stream.run((1, at(f"0{hour}:00"), 0.5))
        with patch.object(state.RevisedTable, "compact", compact_and_crash):
            with pytest.raises(Exception, match="simulated crash"):
                stream.run((1, at("03:00"), 0.5))
        stream.run((1, at("04:00"), 0.5))
    assert rows(table.read(), "predictions", "is_open") == [(5, True)]
    assert rows(table.read_loads(), "load") == [(2,), (3,), (4,)]


@parametrize_crashes
def test_max_event_time_persists_across_restarts(spark, tmp_path, feed, crash):
    stream = feed(alerts.flag_late_readings, schema.SCADA_LOG_SCHEMA)
    stream.run(reading(1, "9:00"))
    with crash(tmp_path / "table"):
        stream.run(reading(2, "8:00"), reading(3, "9:00"), reading(4, "9:30"))
    stream.run()
    stream.run(reading(5, "9:20"))
    late_readings = alerts.late_reading_table(spark, tmp_path / "table").read()
    assert rows(late_readings, "line_id", "late_seconds") == [(2, 3600), (5, 600)]


@parametrize_crashes
def test_reading_is_scored_once_all_features_arrive(
    spark, tmp_path, feed, wind_model, crash
):
    records = [(1, feature, at("00:00"), 6.0, None) for feature in FEATURES]
    stream = feed(scoring.score_records, schema.RECORDS_SCHEMA, wind_model)
    table = PredictionTable(spark, tmp_path / "table")
    stream.run(*records[:9], (1, "logger_time", at("00:00"), 1.0, None))
    assert table.read().count() == 0
    with crash(tmp_path / "table"):
        stream.run(*records[8:])
    stream.run()
    assert rows(table.read()) == [(1, at("00:00"), 0.75)]


def test_running_scorer_loads_newly_published_model(spark, tmp_path):
    def publish_constant_model(n_fault):
        leaf = (0, 0, "", 0.0, -1, -1, 4 - n_fault, n_fault)
        publish(
            create_small_dataframe(spark, [leaf], schema.FOREST_NODES_SCHEMA),
            tmp_path / "model",
        )

    paths = [
        tmp_path / name for name in ("landing", "model", "predictions", "progress")
    ]
    stream = StreamingHarness(
        paths[0],
        schema.SCADA_LOG_SCHEMA,
        partial(scoring.score_readings, spark, *paths, SECOND / 10),
    )
    publish_constant_model(1)
    query = stream.start_job()
    try:
        stream.deliver(reading(1, "9:00"), reading(2, "9:10", None))
        query.processAllAvailable()
        publish_constant_model(2)
        stream.deliver(reading(3, "9:10"), reading(4, "0:00"))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [(at("00:00"), 0.5), (at("09:00"), 0.25), (at("09:10"), None)]
    assert rows(PredictionTable(spark, paths[2]).read(), "ts", "proba") == expected


def test_all_scorers_accept_custom_computed_features(spark, tmp_path):
    nodes = [(0, 0, "gust", 5.0, 1, 2, 4, 4), (0, 1, "", 0.0, -1, -1, 3, 1)]
    model_path = tmp_path / "model.parquet"
    store_path = tmp_path / "store"
    write_table(
        model_path, schema.FOREST_NODES_SCHEMA, [*nodes, (0, 2, "", 0.0, -1, -1, 1, 3)]
    )
    computed = {"gust": ComputedFeature(FEATURES[:2], lambda mean, peak: peak - mean)}
    ingest_paths = (
        tmp_path / "lines",
        store_path,
        tmp_path / "quarantine",
        tmp_path / "ingest",
    )
    start_ingest = partial(ingest.ingest_stream, spark, *ingest_paths)
    stream = StreamingHarness(ingest_paths[0], schema.SCADA_LOG_SCHEMA, start_ingest)
    stream.run(
        reading(1, "0:00"), make_scada_line(2, "6/1/2014 0:10", wec_max_windspeed=9.0)
    )

    with pytest.raises(ValueError, match="lacks: gust"):
        score_pending(spark, store_path, model_path, tmp_path / "batch")
    expected = rows(
        score_pending(
            spark, store_path, model_path, tmp_path / "batch", computed=computed
        )
    )
    assert [proba for *_, proba in expected] == [0.25, 0.75]
    source_by_job = {
        scoring.score_readings: stream.landing,
        scoring.score_records: store_path,
        scoring.follow_store: store_path,
    }
    for job, source_path in source_by_job.items():
        table_path, checkpoint_path = (
            tmp_path / job.__name__ / name for name in ("table", "progress")
        )
        job(
            spark, source_path, model_path, table_path, checkpoint_path, None, computed
        ).awaitTermination()
        assert rows(PredictionTable(spark, table_path).read()) == expected


def test_standalone_live_scorer_handles_late_and_incomplete_readings(
    spark, tmp_path, wind_model
):
    store = SensorStore(spark, tmp_path / "store")
    table = PredictionTable(spark, tmp_path / "table")
    all_sensors = ("logger_time", *FEATURES)

    def store_and_score(*readings):
        records = [
            (1, sensor, at(time_of_day), 6.0)
            for time_of_day, sensors in readings
            for sensor in sensors
        ]
        store.insert_if_absent(
            create_small_dataframe(spark, records, schema.RECORDS_SCHEMA)
        )
        paths = store.folder.path, wind_model, table.folder.path, tmp_path / "progress"
        scoring.follow_store(spark, *paths, every=None).awaitTermination()
        return {ts.hour: proba for _, ts, proba in rows(table.read())}

    assert store_and_score(("02:00", all_sensors), ("03:00", FEATURES[:4])) == {2: 0.75}
    updated_scores = store_and_score(
        ("01:00", all_sensors), ("03:00", all_sensors), ("04:00", all_sensors[:5])
    )
    assert updated_scores == {1: 0.75, 2: 0.75, 3: 0.75, 4: None}


def wait_for_rows(table, min_rows):
    deadline = time.monotonic() + 120
    while table.read().count() < min_rows:
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_ingest_and_scoring_stop_and_restart_independently(spark, tmp_path, wind_model):
    store_path = tmp_path / "store"
    predictions_path = tmp_path / "predictions"
    trigger_interval = SECOND / 10
    ingest_paths = (
        tmp_path / "landing",
        store_path,
        tmp_path / "quarantine",
        tmp_path / "ingest",
    )
    stream = StreamingHarness(
        ingest_paths[0],
        schema.SCADA_LOG_SCHEMA,
        partial(ingest.ingest_stream, spark, *ingest_paths, trigger_interval),
    )
    start_scorer = partial(
        scoring.follow_store,
        spark,
        store_path,
        wind_model,
        predictions_path,
        tmp_path / "scorer",
        trigger_interval,
    )
    scoring_query = start_scorer()
    ingest_query = stream.start_job()
    try:
        stream.deliver(reading(1, "0:00", 1.0))
        ingest_query.processAllAvailable()
        wait_for_rows(PredictionTable(spark, predictions_path), 1)
        scoring_query.stop()

        stream.deliver(reading(2, "0:10", 9.0))
        ingest_query.processAllAvailable()
        ingest_query.stop()
        assert PredictionTable(spark, predictions_path).read().count() == 1

        scoring_query = start_scorer()
        wait_for_rows(PredictionTable(spark, predictions_path), 2)
    finally:
        scoring_query.stop()
        ingest_query.stop()
    assert rows(PredictionTable(spark, predictions_path).read(), "proba") == [
        (0.25,),
        (0.75,),
    ]
