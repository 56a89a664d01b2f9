"""Tests that compare reports with hand-calculated results for a small synthetic fleet."""

from datetime import date

import pytest

from rotorwatch import schema
from rotorwatch.queries import diagnostics, faults, scoring
from rotorwatch.schema import FEATURES
from tests.awkward_fleet import write_table
from tests.support import at, rows

WIND, POWER = "wec_ava_windspeed", "grid_power"


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Write tables where turbine 1 has faults on 1 June (01:00 to 03:00) and briefly on 3 June."""
    readings = [
        (1, at("00:00"), 4.75, 100.0),
        (1, at("02:00"), 5.2, 20.0),
        (1, at("02:30"), 9.0, 0.0),
        (2, at("02:00"), 5.0, 200.0),
        (2, at("00:00", "2015-02-01"), 5.0, 300.0),
    ]
    fault_events = [("01 01", "A"), ("01 02", "A"), ("01 03", "B"), ("03 00", "A")]
    statuses = [
        ("1/6/2014 18:00:00", 0),
        ("2/6/2014 6:00:00", 8),
        ("2/6/2014 8:00:00", 0),
    ]
    scores = [
        ("00:00", 0.8),
        ("01:00", 0.8),
        ("02:00", 0.9),
        ("03:00", 0.2),
        ("04:00", None),
    ]
    tables = {
        ("sensor_store", schema.RECORDS_SCHEMA): [
            (turbine_id, name, ts, {WIND: wind, POWER: power}.get(name, 1.0))
            for turbine_id, ts, wind, power in readings
            for name in FEATURES
        ],
        ("fault_log", schema.FAULT_LOG_SCHEMA): [
            (line_id, 1, f"2014-06-{day_hour}:00:00", code)
            for line_id, (day_hour, code) in enumerate(fault_events)
        ],
        ("status_log", schema.STATUS_LOG_SCHEMA): [
            (line_id, 1, *fields) for line_id, fields in enumerate(statuses)
        ],
        ("stored_predictions", schema.PREDICTIONS_SCHEMA): [
            (1, at(time), proba) for time, proba in scores
        ],
        ("forest_nodes", schema.FOREST_NODES_SCHEMA): [
            (0, 0, POWER, 50.0, 1, 2, 5, 3),
            (0, 1, WIND, 6.0, 3, 4, 1, 3),
            (0, 2, "", 0.0, -1, -1, 4, 0),
            (0, 3, "", 0.0, -1, -1, 1, 1),
            (0, 4, "", 0.0, -1, -1, 0, 2),
            (1, 0, "", 0.0, -1, -1, 3, 1),
        ],
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for (name, ddl), records in tables.items():
        write_table(data_dir / f"{name}.parquet", ddl, records)
    return str(data_dir)


def test_power_curve(spark, fleet):
    assert rows(diagnostics.power_curve(spark, fleet)) == [
        (1, 5.0, 1, 100.0, 200.0, 0.5),
        (2, 5.0, 2, 250.0, 200.0, 1.25),
    ]


def test_energy_loss_excludes_wind_speeds_without_healthy_baseline(spark, fleet):
    assert rows(diagnostics.episode_energy_loss(spark, fleet)) == [
        (1, 0, 7200, 1, 400.0, 40.0, 360.0),
        (1, 1, 0, 0, None, None, None),
    ]


def test_feature_drift(spark, fleet):
    drift = {
        sensor: metrics
        for sensor, *metrics in rows(diagnostics.feature_drift(spark, fleet))
    }
    assert drift == {
        name: [4, 1, {WIND: 0.5, POWER: 1.0}.get(name, 0.0)] for name in FEATURES
    }


def test_fault_cooccurrence(spark, fleet):
    assert rows(faults.fault_cooccurrence(spark, fleet)) == [
        ("A", "B", 1, 2, 0.5),
        ("B", "A", 1, 1, 1.0),
    ]


def test_alert_threshold_curve(spark, fleet):
    assert rows(diagnostics.alert_threshold_curve(spark, fleet)) == [
        (0.2, 3, 1, 3 / 4, 1.0),
        (0.8, 2, 1, 2 / 3, 2 / 3),
        (0.9, 1, 0, 1.0, 1 / 3),
    ]


def test_score_contributions(spark, fleet):
    """Only the 02:30 reading scores >= 0.5. Fault rates on its decision path are 3/8, 3/4 and 1."""
    contributions = scoring.score_contributions(spark, fleet)
    assert set(rows(contributions, "ts", "proba")) == {(at("02:30"), (1 + 1 / 4) / 2)}
    expected = dict.fromkeys(FEATURES, 0.0) | {POWER: 3 / 16, WIND: 1 / 8}
    assert dict(rows(contributions, "feature", "contribution")) == expected


def test_stored_forest_importances(spark, fleet):
    """The first tree's impurity falls from 3.75 to 1.5 and then to 1; the second has no split."""
    importances = dict(
        rows(scoring.stored_forest_importances(spark, fleet), "feature", "importance")
    )
    expected = dict.fromkeys(schema.MODEL_FEATURES, 0.0) | {POWER: 9 / 11, WIND: 2 / 11}
    assert importances == pytest.approx(expected)
