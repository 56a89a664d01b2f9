"""NumPy routines for training the top levels (the trunk) of a tree on distributed examples.

A trunk has few nodes but is traversed again for every level. Each node is therefore represented as
a boolean mask over the examples, so applying a split takes one byte comparison and moves no data.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from rotorwatch.models.levels import Level, Rows, TreeParams, draw_bootstrap_counts
from rotorwatch.models.trees import LEAF
from rotorwatch.models.words import NUM_BINS, unpack_bins

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Trunk:
    """The top levels of a tree: each split's feature and last left bin, and the subtree roots."""

    tests: dict[int, tuple[int, int]] = field(default_factory=dict)
    exits: list[int] = field(default_factory=list)

    def extend(self, nodes: pa.Table, bin_edges: np.ndarray) -> None:
        """Record the splits of newly finalized nodes, skipping leaves."""
        for node in nodes.to_pylist():
            if (feature := node["feature_no"]) != LEAF:
                split_bin = int(bin_edges[feature].searchsorted(node["threshold"]))
                self.tests[node["place"]] = feature, split_bin


class Block:
    """A block of examples, unpacked once and shared by all trees that sample from it."""

    def __init__(self, block: dict, params: TreeParams) -> None:
        self.number, self._rules = block["block"], params
        self._rows = Rows.as_packed(block)
        self._bins = unpack_bins(self._rows.words, len(params.edges))
        slot_dtype = np.min_scalar_type(params.classes * NUM_BINS)
        self._slots = self._bins + (self._rows.cell * NUM_BINS).astype(slot_dtype)

    def tally(
        self, trunk: Trunk, level: Level, sizes: np.ndarray, histograms: np.ndarray
    ) -> None:
        """Add a tree's bootstrap sample to the sizes and histograms of the level below `trunk`."""
        node_samples = self._reaching(trunk, level.tree_no, level.place.tolist())
        for node, (row_indices, weights) in enumerate(node_samples):
            sizes[node] += len(row_indices)
            level.tally_node(node, self._slots, row_indices, weights, histograms)

    def leaving(self, trunk: Trunk, tree_no: int) -> Iterator[tuple[int, Rows]]:
        """Yield a tree's sampled examples, grouped by the subtree root that they reach."""
        words, labels = self._rows.words, self._rows.cell
        node_samples = self._reaching(trunk, tree_no, trunk.exits)
        for node_id, (row_indices, weights) in zip(trunk.exits, node_samples):
            if len(row_indices):
                yield node_id, Rows(
                    words.take(row_indices, axis=0), labels.take(row_indices), weights
                )

    def _reaching(
        self, trunk: Trunk, tree_no: int, node_ids: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and weights of the sampled examples that reach each of `node_ids`."""
        weights = self._rows.weight
        weights = weights * draw_bootstrap_counts(
            len(weights), (self._rules.seed, tree_no, self.number)
        )
        mask_cache = {1: weights > 0}
        for node_id in node_ids:
            row_indices = np.flatnonzero(self._mask(trunk, node_id, mask_cache))
            yield row_indices, weights.take(row_indices)

    def _mask(
        self, trunk: Trunk, node_id: int, mask_cache: dict[int, np.ndarray]
    ) -> np.ndarray:
        if node_id not in mask_cache:
            feature, split_bin = trunk.tests[node_id // 2]
            split_mask = (
                self._bins[feature] > split_bin
                if node_id % 2
                else self._bins[feature] <= split_bin
            )
            mask_cache[node_id] = split_mask & self._mask(
                trunk, node_id // 2, mask_cache
            )
        return mask_cache[node_id]
