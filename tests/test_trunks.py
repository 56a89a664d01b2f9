"""Tests for tree training cost on data too large for one task. All test data is synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rotorwatch.models import growth, levels
from rotorwatch.models.forest import Forest, ForestSettings
from tests.support import rows

SENSORS = [f"oil_{i}" for i in range(14)]


@pytest.mark.parametrize(
    ("depth", "is_shuffled"), [(0, False), (4, False), (6, False), (9, True)]
)
def test_only_deep_trees_shuffle_bootstrap_samples(
    spark, monkeypatch, depth, is_shuffled
):
    rng = np.random.default_rng(5)
    values = rng.random((len(SENSORS), 900))
    labels = (5 * values[0] + 5 * values[-1]).astype(int)
    weights = rng.integers(1, 400, 900) / 2
    examples = spark.createDataFrame(
        pa.table([*values, labels, weights], [*SENSORS, "code", "ticks"])
    )

    def fit_and_collect_nodes():
        settings = ForestSettings(trees=3, max_depth=depth)
        return rows(
            Forest.fit(examples, SENSORS, settings, "code", 10, "ticks").nodes()
        )

    monkeypatch.setattr(growth, "EXAMPLES_PER_BLOCK", 450)
    expected = fit_and_collect_nodes()
    monkeypatch.setattr(growth, "BYTES_PER_TASK", 2_000)
    with patch.object(
        growth, "_grow_branches", wraps=growth._grow_branches
    ) as shuffle_spy:
        assert fit_and_collect_nodes() == expected
    assert shuffle_spy.called == is_shuffled


def test_sampled_row_with_small_label_and_weight_packs_into_ten_bytes():
    block = levels.pack(
        np.zeros((1_000, 10), int), np.arange(1_000) % 2, np.ones(1_000)
    )
    sampled_rows = levels.Rows.unpack({"block": 0, **block}, seed=(0, 0))
    assert sum(map(len, sampled_rows.pack().values())) // len(sampled_rows.cell) == 10


@pytest.mark.parametrize("label", [1, 255, 256])
@pytest.mark.parametrize("weight", [0.5, 255, 256, 2**40])
def test_packing_round_trips_labels_and_weights_of_any_size(label, weight):
    block = levels.pack(
        np.zeros((2, 1), int), np.array([0, label]), np.array([1, weight])
    )
    unpacked = levels.Rows.unpack(block)
    assert (unpacked.cell.tolist(), unpacked.weight.tolist()) == (
        [0, label],
        [1, weight],
    )
