"""Tests that the Spark job count does not grow with tree depth. All test data is synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from rotorwatch.models import growth, node_table, studies
from rotorwatch.models.forest import Forest, ForestSettings
from rotorwatch.schema import FEATURES
from rotorwatch.session import materialize

# Adaptive query execution can slightly vary the number of jobs for the same plan.
MAX_EXTRA_JOBS = 4


@pytest.fixture(scope="module")
def noise(spark):
    """Return examples with random labels, so that trees grow as deep as allowed."""
    columns = {
        "turbine_id": F.col("id") % 2,
        "ts": F.expr("timestamp_ntz'2014-05-01' + make_dt_interval(0, int(id) * 8)"),
        "is_fault": (F.rand(99) < 0.5).cast("int"),
        **{name: F.rand(seed) for seed, name in enumerate(FEATURES)},
    }
    return materialize(spark.range(800, numPartitions=1).withColumns(columns))


def count_spark_jobs(spark, action, *args):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def count_jobs_added_by_depth(spark, run_study):
    shallow_jobs, deep_jobs = (
        count_spark_jobs(spark, run_study, ForestSettings(2, 2, depth))
        for depth in (1, 16)
    )
    assert shallow_jobs > 0
    return deep_jobs - shallow_jobs


def test_warning_model_job_count_does_not_grow_with_depth(spark, noise):
    def run_study(settings):
        examples = noise.withColumnRenamed("is_fault", "fault_ahead")
        studies.score_holdout(examples, "fault_ahead", settings=settings)

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_multiclass_diagnosis_job_count_does_not_grow_with_depth(spark, noise):
    def run_study(settings):
        examples = noise.withColumn("actual_fault", (F.col("id") % 40).cast("string"))
        studies.diagnose(examples, settings=settings)

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_holdout_job_count_does_not_grow_with_depth(spark, noise):
    def run_study(settings):
        studies.score_holdout(noise, settings=settings)

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_collect_trees_orders_nodes_without_object_hash_aggregate(spark, capsys):
    nodes = spark.range(6).selectExpr(
        "id % 2 AS tree_no", "2 - id DIV 2 AS node_no", "id"
    )
    trees = node_table.collect_trees(
        nodes.withColumn("feature", F.col("id").cast("string"))
    )
    assert sorted(map(tuple, trees.collect())) == [
        (0, [4, 2, 0], ["4", "2", "0"]),
        (1, [5, 3, 1], ["5", "3", "1"]),
    ]
    trees.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def test_loading_forest_triggers_no_spark_jobs(spark, noise, tmp_path):
    Forest.fit(noise, FEATURES, ForestSettings(2, 2)).save(spark, tmp_path)
    assert count_spark_jobs(spark, Forest.load, spark, tmp_path) == 0


def test_importances_are_aggregated_in_spark_and_match_node_table(
    spark, noise, tmp_path
):
    Forest.fit(noise, FEATURES, ForestSettings(3, 20)).save(spark, tmp_path)
    forest = Forest.load(spark, tmp_path)
    nodes = node_table.nodes_of_saved_forest(spark, tmp_path)
    expected = node_table.importances(nodes, FEATURES).select("feature", "importance")
    assert forest.importances() == pytest.approx(dict(expected.collect()))
    assert count_spark_jobs(spark, forest.importances) > 0


def test_weighted_custom_sensor_fit_job_count_does_not_grow_with_depth(spark, noise):
    sensors = {f"oil_{i}": F.rand(i) for i in range(25)}
    examples = noise.withColumns({**sensors, "ticks": F.col("id") % 60 + 1})

    def run_study(settings):
        Forest.fit(examples, list(sensors), settings, weight="ticks")

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_cross_validation_job_count_does_not_grow_with_depth(spark, noise):
    def run_study(settings):
        studies.cross_validate(noise, settings=settings)

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_feature_elimination_job_count_does_not_grow_with_depth(spark, noise):
    def run_study(settings):
        studies.eliminate_features(noise, FEATURES[:2], settings=settings)

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_tuning_job_count_does_not_grow_with_depth(spark, noise):
    def run_study(settings):
        studies.tune_depth(noise, [settings.max_depth], settings=settings)

    assert count_jobs_added_by_depth(spark, run_study) <= MAX_EXTRA_JOBS


def test_parallel_depth_tuning_in_task_waves_gives_same_report(noise, monkeypatch):
    def collect_report():
        return studies.tune_depth(noise, [1, 4], settings=ForestSettings(2, 2))[
            0
        ].collect()

    expected = collect_report()
    monkeypatch.setattr(growth, "BYTES_PER_TASK", 6_000)
    monkeypatch.setattr(growth, "_TASKS_PER_WAVE", 0.001)
    assert collect_report() == expected
