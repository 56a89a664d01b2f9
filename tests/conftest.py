"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rotorwatch import schema
from rotorwatch.operators import joins
from rotorwatch.session import session_builder
from tests.awkward_fleet import write_edge_case_fleet, write_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST, which must not affect any result."""
    session = (
        session_builder("rotorwatch tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session with size-based broadcast joins disabled, to simulate large tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    """Return the path to a dataset with enough faults to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward fleet")
    write_edge_case_fleet(data_dir)
    return str(data_dir)


@pytest.fixture
def wind_model(tmp_path: Path) -> str:
    """Write a single-tree forest that predicts 0.25 for wind speeds up to 5 and 0.75 above."""
    nodes = [
        (0, 0, "wec_ava_windspeed", 5.0, 1, 2, 4, 4),
        (0, 1, "", 0.0, -1, -1, 3, 1),
        (0, 2, "", 0.0, -1, -1, 1, 3),
    ]
    write_table(tmp_path / "model.parquet", schema.FOREST_NODES_SCHEMA, nodes)
    return str(tmp_path / "model.parquet")
