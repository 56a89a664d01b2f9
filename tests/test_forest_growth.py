"""Tests for fleet-wide random forest training, persistence and scoring. All data is synthetic."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from rotorwatch.models import forest, growth, levels
from rotorwatch.models.forest import Forest, ForestSettings
from rotorwatch.models.loading import load_model
from rotorwatch.models.trees import LEAF
from rotorwatch.session import materialize_and_release
from tests.support import assert_same_rows, rows

SENSORS = ["heat", "wind", "noise"]
SMALL_FOREST = ForestSettings(trees=3, min_split=10)


@pytest.fixture(scope="module")
def examples(spark):
    heat, wind, noise, label_noise = np.random.default_rng(3).random((4, 900))
    is_fault = (heat + wind + label_noise > 1.5).astype("int32")
    return spark.createDataFrame(
        pa.table([heat, wind, noise, is_fault], [*SENSORS, "is_fault"])
    )


def test_multi_task_trees_match_single_task_trees_and_sample_all_examples(
    examples, monkeypatch
):
    monkeypatch.setattr(growth, "EXAMPLES_PER_BLOCK", 250)
    single_task_df = Forest.fit(examples, SENSORS, SMALL_FOREST).nodes()
    monkeypatch.setattr(growth, "BYTES_PER_TASK", 2_500)
    with patch.object(growth, "_grow_from_roots", side_effect=AssertionError):
        multi_task_df = Forest.fit(examples, SENSORS, SMALL_FOREST).nodes()
    assert rows(multi_task_df) == rows(single_task_df)
    assert [
        sum(root.weights) for root in single_task_df.where("place = 1").collect()
    ] == [900] * 3


@pytest.mark.parametrize("max_depth", [0, 3, 30])
def test_splits_match_brute_force_optimum(max_depth):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(400, 5)).round(1)
    weights = rng.integers(1, 4, 400)
    labels = (values[:, 0] > 0) + rng.integers(3, size=400)
    edges = np.array([levels.compute_bin_edges(column, weights) for column in values.T])
    bins = np.column_stack(
        [col_edges.searchsorted(column) for col_edges, column in zip(edges, values.T)]
    )
    params = levels.TreeParams(
        edges, classes=5, min_split=20, max_depth=max_depth, seed=0
    )
    block = levels.Rows.unpack(levels.pack(bins, labels, weights))
    node_batches = levels.grow_branch(levels.Level.at(params, 0), [block])
    tree = pa.Table.from_batches(node_batches).sort_by("place")

    def weighted_gini(mask):
        totals = np.bincount(labels[mask], weights[mask])
        return totals.sum() - totals @ totals / totals.sum()

    pending_masks = {1: np.ones(400, bool)}
    expected = np.zeros((400, 5))
    for node in tree.to_pylist():
        node_id = node["place"]
        node_mask = pending_masks.pop(node["place"])
        totals = np.bincount(labels[node_mask], weights[node_mask], 5)
        assert node["labels"] == np.flatnonzero(totals).tolist()
        assert node["weights"] == totals[totals > 0].tolist()
        gains = {(LEAF, 0.0): 0.0}
        for feature in params.tried(0, np.array([node_id])).ravel():
            for edge in edges[feature]:
                child_masks = node_mask & (values[:, feature] <= edge), node_mask & (
                    values[:, feature] > edge
                )
                if (
                    node_id < 2**max_depth
                    and min(weights[mask].sum() for mask in child_masks) >= 10
                ):
                    gains[feature, edge] = weighted_gini(node_mask) - sum(
                        map(weighted_gini, child_masks)
                    )
        best_gain = pytest.approx(max(gains.values()), abs=1e-9)
        assert (
            gains[node["feature_no"], node["threshold"]] == best_gain
            and node["gain"] == best_gain
        )
        if node["feature_no"] == LEAF:
            expected[node_mask] = totals / totals.sum()
        else:
            goes_left = values[:, node["feature_no"]] <= node["threshold"]
            pending_masks |= {
                2 * node_id: node_mask & goes_left,
                2 * node_id + 1: node_mask & ~goes_left,
            }
    assert not pending_masks

    votes = np.zeros((400, 5))
    levels.add_votes(tree, values, votes, stride=150)
    np.testing.assert_allclose(votes, expected)


def test_forest_is_saved_as_table_and_scores_in_multiple_passes(
    spark, examples, tmp_path
):
    model = Forest.fit(examples, SENSORS, SMALL_FOREST)
    path = tmp_path / "the model"
    expected = model.score(examples).toArrow()
    model.save(spark, path)
    assert rows(spark.read.parquet(str(path / "v000001" / "nodes"))) == rows(
        model.nodes()
    )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    readings_df = session.createDataFrame(examples.toArrow()).coalesce(1)
    with patch.object(forest, "_NUMBERS_PER_PASS", 1_000):
        assert_same_rows(load_model(session, path).score(readings_df), expected)


def test_rejects_out_of_range_label(examples):
    with pytest.raises(ValueError, match="label from 0 to 1"):
        Forest.fit(examples.withColumn("is_fault", F.lit(2)), SENSORS, SMALL_FOREST)


def test_forest_saved_as_spark_ml_pipeline_loads_and_scores(spark, examples, tmp_path):
    assembler = VectorAssembler(inputCols=SENSORS, outputCol="features")
    classifier = RandomForestClassifier(labelCol="is_fault", numTrees=2, maxDepth=2)
    pipeline = Pipeline(stages=[assembler, classifier]).fit(examples)
    pipeline.save(str(tmp_path / "v000001"))
    model = load_model(spark, tmp_path)
    assert model.features == SENSORS
    expected = sorted(
        (row.probability[1],) for row in pipeline.transform(examples).collect()
    )
    assert rows(model.score(examples), "proba") == expected


def test_bootstrap_samples_for_large_trees_are_shuffled_in_batches(
    spark, examples, monkeypatch
):
    single_task_df = Forest.fit(examples, SENSORS, SMALL_FOREST).nodes()
    monkeypatch.setattr(growth, "BYTES_PER_TASK", 12_000)
    monkeypatch.setattr(
        growth, "_TASKS_PER_WAVE", 2 / spark.sparkContext.defaultParallelism
    )
    with patch.object(
        growth, "_grow_branches", wraps=growth._grow_branches
    ) as grow_spy:
        assert rows(Forest.fit(examples, SENSORS, SMALL_FOREST).nodes()) == rows(
            single_task_df
        )
    assert [list(call.args[2]) for call in grow_spy.call_args_list] == [[0, 1], [2]]


def test_materialize_and_release_removes_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        folders = [Path(str(folder)) for folder in disk_manager.localDirs()]
        return {file for folder in folders for file in folder.glob("*/shuffle_*")}

    files_before = list_shuffle_files()
    shuffled_df = spark.range(100).repartition(3, "id")
    materialized_df = materialize_and_release(shuffled_df)
    assert list_shuffle_files() <= files_before
    assert rows(materialized_df) == rows(spark.range(100))
