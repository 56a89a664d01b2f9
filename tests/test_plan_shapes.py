"""Tests for the physical plan properties that jobs need to scale to a large fleet."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from rotorwatch.operators.joins import join_intervals, join_lookup
from rotorwatch.plans import examples
from rotorwatch.queries import diagnostics, faults, ingest, scoring, series
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.logs import SCADA_LOG
from rotorwatch.sources.store import SensorStore


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.episode_sensor_phases,
        diagnostics.episode_detection,
        faults.fleet_wide_episodes,
        faults.fault_cooccurrence,
    ],
)
def test_time_joins_are_equi_joins_without_python_udfs(
    cluster, small_fleet, plan_of, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Python", plan_of(query(cluster, small_fleet))
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.previous_row_stamping,
        series.read_sensor_series,
        diagnostics.alert_threshold_curve,
    ],
)
def test_windows_are_partitioned_or_ordered_by_block(
    cluster, small_fleet, plan_of, query
):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specified", plan_of(query(cluster, small_fleet))
    )
    assert window_specs
    assert all(re.search("_block|_day|status_date", spec) for spec in window_specs)


def test_interval_join_splits_skewed_partition_across_tasks(cluster):
    # Scale the AQE partition size thresholds down to match the test data.
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    noon = "TIMESTAMP_NTZ '2014-06-01 12:00:00'"
    skewed_df = cluster.range(300_000, numPartitions=12).selectExpr(
        "id",
        "if(id % 10 = 0, id, 0) AS unit",
        f"{noon} + make_dt_interval(0, 0, id % 7) AS ts",
    )
    intervals = cluster.range(50).selectExpr(
        "id AS unit", f"{noon} start_ts", f"{noon} end_ts"
    )
    joined = join_intervals(skewed_df, intervals, ["unit"], "ts", "left")
    partition_ids = (
        joined.select("id", F.spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_small_episode_table_is_broadcast_to_avoid_shuffling_store(
    spark, small_fleet, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(diagnostics.sensor_fault_profile(session, small_fleet))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_feature_assembly_uses_one_shuffle_and_no_join(cluster, small_fleet, plan_of):
    plan = plan_of(scoring.assemble_features(cluster, small_fleet))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Sort|text_value", plan)


def test_log_is_parsed_once_and_unused_columns_are_pruned(
    cluster, small_fleet, plan_of
):
    plan = plan_of(faults.turbine_reliability(cluster, small_fleet))
    assert plan.count("regexp_replace") == 1
    assert "line_id" not in plan


def test_training_reads_each_raw_line_once(spark, small_fleet):
    fleet = Fleet(spark, small_fleet)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = fleet.lines(SCADA_LOG)
    readings = SCADA_LOG.valid(lines.mapInArrow(count_rows, lines.schema))
    assert examples.training_readings(readings, fleet.faults()).count() > 0
    assert rows_read.value == lines.count()


def test_lookup_join_salts_only_skewed_keys(cluster):
    unit = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100)
    skewed_df = cluster.range(30_000).select("id", unit.alias("unit"))
    cluster.conf.set("spark.sql.adaptive.enabled", False)
    joined = join_lookup(skewed_df, cluster.range(100).toDF("unit"), ["unit"], "id")
    partitions_by_key = (
        joined.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("unit")
        .task
    )
    assert partitions_by_key.size().sum() == 30_000
    assert (
        partitions_by_key.nunique()[0] >= 4
        and (partitions_by_key.nunique()[1:] == 1).all()
    )


def test_store_reads_use_partition_pruning_and_predicate_pushdown(
    cluster, small_fleet, plan_of, tmp_path
):
    store = SensorStore(cluster, tmp_path)
    store.replace(Fleet(cluster, small_fleet).records())
    single_day_df = store.read_sensors(["grid_power"], [date(2014, 12, 31)])
    assert {path.split("/")[-2] for path in single_day_df.inputFiles()} == {
        "month=2014-12-01"
    }
    plan = plan_of(single_day_df)
    assert "EqualTo(day,2014-12-31)" in plan
    assert "EqualTo(sensor,grid_power)" in plan
