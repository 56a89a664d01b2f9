"""Tests for batch job side outputs, idempotency and crash recovery.

All rows and files are synthetic, and some are deliberately invalid.
"""

import csv
import gzip
from datetime import date
from pathlib import Path

import pytest

from rotorwatch import schema
from rotorwatch.jobs import onboarding, scoring, training, upkeep
from rotorwatch.session import create_small_dataframe
from rotorwatch.sources.folders import resolve_path
from rotorwatch.sources.logs import FAULT_LOG, SCADA_LOG, Quarantine
from rotorwatch.sources.store import PredictionTable, SensorStore
from rotorwatch.sources.turbine_files import read_turbine_file
from tests.awkward_fleet import write_table
from tests.support import at, crash_before_commit, rows, make_scada_line


@pytest.fixture
def cycle(spark, tmp_path, wind_model):
    """Return a function that runs one ingest-and-score cycle on `(time_str, wind)` readings.

    The function returns all predictions, each flagged with whether the cycle reported it as inserted.
    """

    def run_cycle(*readings):
        lines = [
            make_scada_line(line_id, f"6/1/2014 {time_str}", wind)
            for line_id, (time_str, wind) in enumerate(readings)
        ]
        write_table(tmp_path / "delivery.parquet", schema.SCADA_LOG_SCHEMA, lines)
        ingest_paths = (
            tmp_path / name for name in ("delivery.parquet", "store", "quarantine")
        )
        table = PredictionTable(spark, tmp_path / "predictions")
        inserted_rows = rows(
            scoring.ingest_and_score(
                spark, *ingest_paths, wind_model, table.folder.path
            )
        )
        return [(*row[1:], row in inserted_rows) for row in rows(table.read())]

    return run_cycle


def test_incremental_scoring_skips_late_readings_until_backfill(
    spark, tmp_path, cycle, wind_model
):
    assert cycle(("0:10", 5.0)) == [(at("00:10"), 0.25, True)]
    assert cycle(("0:05", 6.0), ("0:10", 9.0), ("0:20", None)) == [
        (at("00:10"), 0.25, False),
        (at("00:20"), None, True),
    ]
    assert not any(is_new for *_, is_new in cycle(("0:20", 9.0)))

    paths = tmp_path / "store", wind_model, tmp_path / "predictions"
    assert rows(scoring.score_skipped(spark, *paths), "ts", "proba") == [
        (at("00:05"), 0.75)
    ]
    assert scoring.score_skipped(spark, *paths).count() == 0


def add_readings(spark, store_path, *lines):
    SensorStore(spark, store_path).add_readings(
        SCADA_LOG.valid(create_small_dataframe(spark, lines, SCADA_LOG.schema))
    )


@pytest.mark.parametrize("job", [scoring.score_pending, scoring.score_arrivals])
def test_incremental_scoring_does_not_read_processed_files(
    spark, tmp_path, wind_model, job
):
    store_path = tmp_path / "store"
    predictions_path = tmp_path / "predictions"
    history = [make_scada_line(month, f"{month}/1/2014 0:00") for month in range(1, 7)]
    add_readings(
        spark, store_path, *history, make_scada_line(0, "1/1/2014 0:00", turbine_id=2)
    )
    assert job(spark, store_path, wind_model, predictions_path).count() == 7

    old_files = list(tmp_path.glob("*/v*/load=*/month=*/*.parquet"))
    assert len(old_files) >= 12
    for file in old_files:
        file.write_text("made unreadable on purpose")
    add_readings(spark, store_path, make_scada_line(7, "7/1/2014 0:00"))
    add_readings(spark, store_path, make_scada_line(8, "8/1/2014 0:00", turbine_id=2))
    inserted_df = job(spark, store_path, wind_model, predictions_path)
    assert [(turbine_id, ts.month) for turbine_id, ts, _ in rows(inserted_df)] == [
        (1, 7),
        (2, 8),
    ]
    assert job(spark, store_path, wind_model, predictions_path).isEmpty()


def test_readings_ahead_of_watermark_are_scored_once_it_advances(
    spark, tmp_path, wind_model
):
    store_path = tmp_path / "store"
    predictions_path = tmp_path / "predictions"

    def score_and_get_months():
        inserted_df = scoring.score_pending(
            spark, store_path, wind_model, predictions_path
        )
        return [ts.month for (ts,) in rows(inserted_df, "ts")]

    def insert_features_only(month):
        records = [
            (1, name, at("00:00", date(2014, month, 1)), 1.0)
            for name in schema.FEATURES
        ]
        SensorStore(spark, store_path).insert_if_absent(
            create_small_dataframe(spark, records, schema.RECORDS_SCHEMA)
        )

    add_readings(spark, store_path, make_scada_line(1, "1/1/2014 0:00"))
    insert_features_only(2)
    insert_features_only(4)
    assert score_and_get_months() == [1]
    add_readings(spark, store_path, make_scada_line(3, "3/1/2014 0:00"))
    assert score_and_get_months() == [2, 3]
    add_readings(spark, store_path, make_scada_line(5, "5/1/2014 0:00"))
    upkeep.compact(spark, store_path, predictions_path)
    assert score_and_get_months() == [4, 5]


@pytest.mark.parametrize("table", ["store", "predictions"])
def test_cycle_rerun_after_crash_is_idempotent(spark, tmp_path, cycle, table):
    batch = ("0:00", 1.0), ("0:10", 9.0), ("25:00", 1.0)
    with crash_before_commit(tmp_path / table):
        cycle(*batch)
    assert cycle(*batch) == [(at("00:00"), 0.25, True), (at("00:10"), 0.75, True)]
    assert SensorStore(spark, tmp_path / "store").read().count() == 26
    assert rows(
        Quarantine(spark, tmp_path / "quarantine").read(), "line_id", "reason"
    ) == [(2, "bad_time")]


def read_csv_rows(spark, path):
    for file in sorted(Path(resolve_path(spark, path)).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            yield from csv.DictReader(csv_file)


def write_turbine_folder(folder, scada, status="", faults=""):
    folder.mkdir(parents=True)
    (folder / "scada_data.csv").write_text(scada)
    (folder / "status_data.csv").write_text(
        "Time,Main Status,Sub Status,Status Text\n" + status
    )
    (folder / "fault_data.csv").write_text("DateTime,Fault\n" + faults)


def test_import_reports_missing_file_or_sensor(spark, tmp_path, wind_model):
    write_turbine_folder(tmp_path / "turbines" / "1", "DateTime,Error\n")
    paths = [tmp_path / name for name in ("turbines", "store", "logs", "rejects")]
    with pytest.raises(ValueError, match="has no Time column"):
        onboarding.import_turbines(spark, *paths, wind_model, tmp_path / "predictions")
    (tmp_path / "turbines" / "2").mkdir()
    with pytest.raises(FileNotFoundError, match="2/scada_data.csv"):
        onboarding.import_turbines(spark, *paths, wind_model, tmp_path / "predictions")
    assert not paths[1].exists()


def test_turbine_with_custom_sensors_is_scored_end_to_end(spark, tmp_path):
    oil_temperatures = [40, 41, 42, 43, 90, 91, 92, 44, 45]
    lines = [
        f"6/1/2014 {hour}:00,1,0,{oil_temp}\n"
        for hour, oil_temp in enumerate(oil_temperatures)
    ]
    (tmp_path / "scada.csv").write_text(
        "DateTime,Time,Error,Gear: oil temp.\n" + "".join(lines)
    )
    (tmp_path / "faults.csv").write_text(
        "DateTime,Fault\n2014-06-01 04:00:00,OIL\n2014-06-01 06:10:00,OIL\n"
    )
    readings_df = SCADA_LOG.valid(
        read_turbine_file(spark, tmp_path / "scada.csv", SCADA_LOG)
    )
    faults_df = FAULT_LOG.valid(
        read_turbine_file(spark, tmp_path / "faults.csv", FAULT_LOG)
    )

    store_path, model_path, nodes_path = (
        tmp_path / name for name in ("store", "model", "nodes")
    )
    SensorStore(spark, store_path).add_readings(readings_df)
    training.publish_model(
        readings_df, faults_df, model_path, features=["gear_oil_temp"]
    )
    training.export_model(spark, model_path, nodes_path)
    for deployed_path in (model_path, nodes_path):
        predictions_df = scoring.score_pending(
            spark, store_path, deployed_path, tmp_path / f"by {deployed_path.name}"
        )
        alarms = [proba > 0.5 for _, proba in rows(predictions_df, "ts", "proba")]
        assert alarms == [oil_temp >= 90 for oil_temp in oil_temperatures]


def assert_compressed_copy(compressed_dir, uncompressed_dir):
    files = sorted(compressed_dir.glob("current/part-*"))
    expected = b"".join(
        file.read_bytes() for file in sorted(uncompressed_dir.glob("current/*.csv"))
    )
    assert b"".join(gzip.decompress(file.read_bytes()) for file in files) == expected
    assert sum(file.stat().st_size for file in files) < len(expected) / 5
