"""Tests for the cost of tree training and inference. All test data is synthetic."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rotorwatch.models import levels
from rotorwatch.models.trees import LEAF
from rotorwatch.models.words import BinnedReadings, WeightedWords


def make_rules(num_features, num_classes, min_split):
    bin_edges = np.tile(
        [*np.arange(levels.NUM_BINS - 1) + 0.5, np.inf], (num_features, 1)
    )
    return levels.TreeParams(bin_edges, num_classes, min_split, max_depth=30, seed=0)


def test_split_search_over_many_small_nodes_uses_bounded_memory():
    num_nodes, num_classes = 5_000, 3
    node_ids, labels = np.divmod(np.arange(num_nodes * num_classes), num_classes)
    level = levels.Level(
        make_rules(1, num_classes, 4), 0, np.arange(num_nodes) + 8_192, node_ids, labels
    )
    histograms = level.empty_histograms()
    histograms[
        0, np.arange(len(node_ids)) * levels.NUM_BINS + node_ids % 30 + (labels > 0)
    ] = 5
    tracemalloc.start()
    try:
        _, _, split_bins, _ = level._best_splits(histograms)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert split_bins.tolist() == [i % 30 for i in range(num_nodes)]
    assert peak_bytes < 2 * histograms.nbytes


def make_training_data(num_features, num_rows=4_000):
    rng = np.random.default_rng(num_features)
    bins = rng.integers(levels.NUM_BINS, size=(num_rows, num_features))
    return bins, (bins[:, -1] > 20) + (rng.random(num_rows) < 0.3).astype(int)


def grow_tree(bins, labels, weights, min_split, tree_no=0):
    root = levels.Level.at(make_rules(bins.shape[1], 4, min_split), tree_no)
    block = levels.Rows.unpack(levels.pack(bins, labels, weights))
    return pa.Table.from_batches(levels.grow_branch(root, [block])).sort_by("place")


def spy_on(cls, method_name):
    return patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


@pytest.mark.parametrize("features", [1, 2, 6, 7, 11, 12, 13, 25])
@pytest.mark.parametrize("unit", [1, 60, 2**22, 2**30, 0.1])
def test_histogram_subtraction_grows_same_tree_as_direct_counting(
    features, unit, monkeypatch
):
    bins, labels = make_training_data(features)
    weights = unit * (np.arange(len(labels)) % 4 + 1)
    trees = []
    for large_cell_threshold in (0, 40, len(labels)):
        monkeypatch.setattr(levels, "LARGE_CELL", large_cell_threshold)
        trees.append(grow_tree(bins, labels, weights, 100 * unit))
    with patch.object(
        levels, "_split_large_nodes", lambda level, blocks: ([], level, blocks)
    ):
        assert trees == [grow_tree(bins, labels, weights, 100 * unit)] * 3
    assert len(trees[0]) > 20


def test_only_smaller_child_of_large_node_is_counted():
    bins, labels = make_training_data(10, 100_000)
    with spy_on(WeightedWords, "count") as count_spy, spy_on(
        levels.Level, "tally"
    ) as tally_spy:
        tree = grow_tree(bins, labels, np.ones(len(labels)), 10_000).to_pylist()
    internal_node_weight = sum(
        sum(node["weights"]) for node in tree if node["feature_no"] != LEAF
    )
    assert (
        sum(len(call.args[1]) for call in count_spy.call_args_list)
        <= len(labels) + internal_node_weight / 2
    )
    assert internal_node_weight > 3 * len(labels) and not tally_spy.called


@pytest.mark.parametrize("features", [1, 12, 25])
@pytest.mark.parametrize("size", [5, 400])
def test_prebinned_readings_reach_correct_leaf_in_every_tree(features, size):
    bins, labels = make_training_data(features)
    values = np.random.default_rng(1).integers(-2, 66, (size, features)) / 2
    readings = BinnedReadings(values)
    votes = np.zeros((size, 4))
    expected = np.zeros((size, 4))
    for tree_no, min_split in enumerate([9_000, 1_500, 400, 50]):
        tree = grow_tree(bins, labels, np.ones(len(labels)), min_split, tree_no)
        levels.add_votes(tree, readings, votes, stride=150)
        nodes = {node["place"]: node for node in tree.to_pylist()}
        for reading, expected_votes in zip(values, expected):
            node = nodes[1]
            while node["feature_no"] != LEAF:
                node = nodes[
                    2 * node["place"]
                    + (reading[node["feature_no"]] > node["threshold"])
                ]
            expected_votes[node["labels"]] += np.divide(
                node["weights"], sum(node["weights"])
            )
    np.testing.assert_allclose(votes, expected)


def test_duplicate_examples_are_aggregated_with_few_features():
    bins, labels = make_training_data(2, 100_000)
    with spy_on(WeightedWords, "count") as count_spy:
        tree = grow_tree(bins, labels, np.ones(len(labels)), 100)
    assert (
        max(len(call.args[1]) for call in count_spy.call_args_list)
        <= levels.NUM_BINS**2
    )
    assert tree["weights"][0].as_py() == np.bincount(labels).tolist()
