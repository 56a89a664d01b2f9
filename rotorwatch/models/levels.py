"""NumPy kernels for the fleet-wide forest, operating on one tree level and one block of rows.

A node is identified by its heap index, `place`: 1 for the root, and 2p and 2p + 1 for the children
of p. Subtrees grown in different tasks can therefore be merged without renumbering.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from rotorwatch.models.trees import LEAF
from rotorwatch.models.words import (
    NUM_BINS,
    BITS_PER_BIN,
    CACHED_ROWS,
    FEATURES_PER_WORD,
    BinnedReadings,
    WeightedWords,
    bins_at,
    exceeds_bin,
    pack_bins,
    word_at,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum examples per class at which storing a node's examples in separate arrays is faster.
LARGE_CELL = 2_000
# Number of cells per chunk, chosen so that their histograms fit in the CPU cache.
_CACHED_CELLS = 512

# Class weights are sparse: a node stores only the classes that reach it.
NODE_SCHEMA = (
    "tree_no bigint, place bigint, feature_no bigint, threshold double, gain double, "
    "labels array<bigint>, weights array<double>"
)


def summarize_quantiles(
    values: np.ndarray, weights: np.ndarray, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize weighted values as about `num_points` evenly spaced, weighted quantiles."""
    distinct, cum_weights, ends = _find_bin_ends(values, weights, num_points)
    ends = np.append(ends, len(distinct) - 1)
    return distinct[ends], np.diff(cum_weights[ends], prepend=0)


def compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway to the next bin. Unused bins end at infinity."""
    distinct, _, ends = _find_bin_ends(values, weights, NUM_BINS)
    low, high = distinct[ends], distinct[ends + 1]
    midpoint = low / 2 + high / 2
    return np.append(
        np.where(midpoint < high, midpoint, low), [np.inf] * (NUM_BINS - len(ends))
    )


def _find_bin_ends(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> tuple[np.ndarray, ...]:
    """Return distinct values, cumulative weights and the end index of each bin but the last."""
    distinct, rank = np.unique(values, return_inverse=True)
    cum_weights = np.bincount(rank, weights).cumsum()
    ends = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        positions = np.interp(
            cum_weights[-1] * np.arange(1, bins) / bins, cum_weights[:-1], ends
        )
        ends = np.unique(positions.round().astype(int))
    return distinct, cum_weights, ends


@dataclass
class Rows:
    """A batch of examples, each with its bit-packed bins (`words`), `cell` index and `weight`.

    A cell is a (node, class) pair within a level. At the root, the cell index equals the label.
    """

    words: np.ndarray
    cell: np.ndarray
    weight: np.ndarray

    @classmethod
    def as_packed(cls, block: dict) -> "Rows":
        """Deserialize a block, preserving the row positions used for bootstrap sampling."""
        labels = _from_bytes(block["labels"])
        weights = _from_bytes(block["weights"])
        words = np.frombuffer(block["bins"], np.int64).reshape(len(labels), -1)
        return cls(words, labels.astype(int), weights.astype(float))

    @classmethod
    def unpack(cls, block: dict, seed: tuple[int, ...] | None = None) -> "Rows":
        """Deserialize a block, bootstrap it if `seed` is given, and drop zero-weight rows."""
        rows = cls.as_packed(block)
        if seed is not None:
            rows.weight *= draw_bootstrap_counts(
                len(rows.weight), (*seed, block["block"])
            )
        return rows.where(rows.weight > 0)

    def where(self, mask: np.ndarray) -> "Rows":
        """Filter the examples by a boolean mask."""
        idx = np.flatnonzero(mask)
        return Rows(
            self.words.take(idx, axis=0), self.cell.take(idx), self.weight.take(idx)
        )

    def pack(self) -> dict[str, bytes]:
        """Serialize to three byte strings, which Spark transfers much faster than single rows."""
        return {
            "bins": self.words.tobytes(),
            "labels": _to_bytes(self.cell.astype(np.int32)),
            "weights": _to_bytes(self.weight.astype(np.float32)),
        }


def draw_bootstrap_counts(size: int, seed: tuple[int, ...]) -> np.ndarray:
    """Sample `size` examples with replacement and return how often each was drawn."""
    return np.bincount(
        np.random.default_rng(seed).integers(size, size=size), minlength=size
    )


def _to_bytes(values: np.ndarray) -> bytes:
    """Serialize non-negative values, as uint8 if lossless. The last byte is the dtype code."""
    if (
        values.max(initial=0) < 256
        and ((downcast := values.astype(np.uint8)) == values).all()
    ):
        values = downcast
    return values.tobytes() + values.dtype.char.encode()


def _from_bytes(packed: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(packed)[:-1], chr(packed[-1]))


def pack(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, bytes]:
    """Serialize examples into a block. `bins` has one row per example."""
    return Rows(pack_bins(bins), labels, weights).pack()


@dataclass(frozen=True)
class TreeParams:
    """Parameters shared by all trees. `edges` has one `compute_bin_edges` row per feature."""

    edges: np.ndarray
    classes: int
    min_split: int
    max_depth: int
    seed: int

    def tried(self, tree_no: int, place: np.ndarray) -> np.ndarray:
        """Sample candidate features per node. Hashing makes this deterministic across tasks."""
        num_features = len(self.edges)
        salts = np.random.SeedSequence([self.seed, tree_no]).generate_state(
            num_features, np.uint64
        )
        keys = place.astype(np.uint64)[:, None] + salts
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(factor)
        return keys.argsort(axis=1)[:, : math.ceil(math.sqrt(num_features))].T


class Level:
    """The splittable nodes at one tree depth, with each cell's `node` and `label`."""

    def __init__(
        self,
        params: TreeParams,
        tree_no: int,
        place: np.ndarray,
        node: np.ndarray,
        label: np.ndarray,
    ) -> None:
        self.rules, self.tree_no = params, tree_no
        self.place = place
        self.node = node
        self.label = label
        self._tried = params.tried(tree_no, place).take(node, axis=1)

    @classmethod
    def at(cls, params: TreeParams, tree_no: int, place: int = 1) -> "Level":
        """Create a level containing only the root of a tree or subtree."""
        labels = np.arange(params.classes)
        return cls(params, tree_no, np.array([place]), np.zeros_like(labels), labels)

    def empty_histograms(self) -> np.ndarray:
        """Allocate zeroed histograms: a row per candidate feature, a column per (cell, bin)."""
        return np.zeros((len(self._tried), len(self.node) * NUM_BINS))

    def tally(self, rows: Rows, histograms: np.ndarray) -> None:
        """Add the weights of `rows` to the histograms in place."""
        cell_slice, cell = _cell_range(rows.cell)
        bin_offset = rows.cell * NUM_BINS
        for features, histogram in zip(self._tried[:, cell_slice], histograms):
            flat_bins = bins_at(rows.words, features, cell)
            flat_bins += bin_offset
            np.add.at(histogram, flat_bins, rows.weight)

    def tally_node(
        self,
        node: int,
        flat_bins: np.ndarray,
        row_idx: np.ndarray,
        weight: np.ndarray,
        histograms: np.ndarray,
    ) -> None:
        """Add one node's examples, selected by `row_idx`, to the histograms in place.

        `flat_bins` holds `label * NUM_BINS + bin` for each feature and example.
        """
        cells = slice(*self.node.searchsorted([node, node + 1]))
        for feature, histogram in zip(self._tried[:, cells.start], histograms):
            counts = np.bincount(
                flat_bins[feature].take(row_idx), weight, self.rules.classes * NUM_BINS
            )
            histogram.reshape(-1, NUM_BINS)[cells] += counts.reshape(-1, NUM_BINS)[
                self.label[cells]
            ]

    def split(
        self, histograms: np.ndarray, node_mask: np.ndarray | bool = True
    ) -> tuple[pa.Table, "Level"]:
        """Finalize the selected nodes. Return them with their leaf children, and the next level."""
        node, params = self.node, self.rules
        gain, feature, split_bin, child_weights = self._best_splits(histograms)
        node_mask = np.broadcast_to(node_mask, gain.shape)
        gain[self.place >> params.max_depth > 0] = 0.0
        is_split = (gain > 0) & node_mask
        weight = histograms[0].reshape(-1, NUM_BINS).sum(axis=1)
        cell_mask = node_mask[node] & (weight > 0)
        threshold = np.where(is_split, params.edges[feature, split_bin], 0.0)
        split_cols = (
            np.where(is_split, feature, LEAF)[node_mask],
            threshold[node_mask],
            gain[node_mask],
        )
        finalized = self._nodes(
            self.place[node[cell_mask]],
            self.label[cell_mask],
            weight[cell_mask],
            *split_cols,
        )

        # Cell c splits into cells 2c and 2c + 1, which belong to the left and right child.
        child_cells = np.flatnonzero(is_split[node, None] & (child_weights > 0))
        place = 2 * self.place[node[child_cells // 2]] + child_cells % 2
        order = place.argsort(kind="stable")
        child_cells = child_cells[order]
        place = place[order]
        label = self.label[child_cells // 2]
        weight = child_weights.ravel()[child_cells]
        child = np.unique(place, return_inverse=True)[1]
        can_split = (np.bincount(child) > 1) & (
            np.bincount(child, weight) >= params.min_split
        )
        is_active = can_split[child] & (place >> params.max_depth == 0)
        leaves = self._nodes(
            place[~is_active], label[~is_active], weight[~is_active], LEAF, 0.0, 0.0
        )

        self._feature, self._cut = feature[node], split_bin[node]
        self._next_cell = np.full(child_weights.size, -1)
        self._next_cell[child_cells[is_active]] = np.arange(is_active.sum())
        next_nodes = np.unique(place[is_active], return_inverse=True)
        next_level = Level(params, self.tree_no, *next_nodes, label[is_active])
        return pa.concat_tables([finalized, leaves]), next_level

    def descend(self, rows: Rows) -> Rows:
        """After `split`, return the `rows` that reach the next level, with updated cell indices."""
        cell_slice, cell = _cell_range(rows.cell)
        goes_right = bins_at(
            rows.words, self._feature[cell_slice], cell
        ) > self._cut.take(rows.cell)
        next_rows = Rows(
            rows.words, self._next_cell.take(2 * rows.cell + goes_right), rows.weight
        )
        return (
            next_rows.where(next_rows.cell >= 0)
            if next_rows.cell.min(initial=0) < 0
            else next_rows
        )

    def choose(self, counts: np.ndarray) -> np.ndarray:
        """Select the candidate features' histograms from each cell's `counts` for all features."""
        return counts[np.arange(len(counts)), self._tried].reshape(len(self._tried), -1)

    def divide(
        self, cells: list[np.ndarray], counts: np.ndarray, layout: WeightedWords
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """After `split`, consume `cells` and return the next level's cells and their counts.

        Uses histogram subtraction: only the smaller child is counted, and the larger child's counts
        are derived from the parent's.
        """
        next_cells = [None] * (self._next_cell.max() + 1)
        next_counts = np.empty((len(next_cells), *counts.shape[1:]))
        splits = zip(self._feature.tolist(), self._cut.tolist())
        for cell, (split, children) in enumerate(
            zip(splits, self._next_cell.reshape(-1, 2).tolist())
        ):
            examples, cells[cell] = cells[cell], None
            if max(children) < 0:
                continue
            in_smaller = exceeds_bin(examples, *split)
            larger, smaller = children
            if 2 * np.count_nonzero(in_smaller) > len(examples):
                in_smaller, larger, smaller = ~in_smaller, smaller, larger
            smaller_examples = examples.compress(in_smaller, axis=0)
            smaller_counts = layout.count(smaller_examples)
            if smaller >= 0:
                next_cells[smaller], next_counts[smaller] = (
                    smaller_examples,
                    smaller_counts,
                )
            if larger >= 0:
                next_cells[larger] = examples.compress(~in_smaller, axis=0)
                next_counts[larger] = counts[cell] - smaller_counts
        return next_cells, next_counts

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the split with the highest Gini gain for each node.

        Returns each node's gain, feature and last left bin, and each cell's left and right weights.
        """
        starts = np.unique(np.searchsorted(self.node, self.node[::_CACHED_CELLS]))
        by_cell = histograms.reshape(len(histograms), -1, NUM_BINS)
        chunk_results = [
            self._best_of(
                self.node[a:b] - self.node[a], self._tried[:, a:b], by_cell[:, a:b]
            )
            for a, b in pairwise([*starts, len(self.node)])
        ]
        return tuple(map(np.concatenate, zip(*chunk_results)))

    def _best_of(
        self, node: np.ndarray, features: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute `_best_splits` for one chunk of nodes, indexed from 0."""
        nodes = np.arange(node[-1] + 1)
        first_cell = np.searchsorted(node, nodes)
        other_cells = np.delete(np.arange(len(node)), first_cell)
        flat_bins = (node[other_cells, None] * NUM_BINS + np.arange(NUM_BINS)).ravel()

        def sum_by_node(weights: np.ndarray) -> np.ndarray:
            """Sum over each node's cells. A node has at least two, and usually exactly two."""
            other_weights = weights.take(other_cells, axis=0)
            if len(other_cells) > len(nodes):
                other_weights = np.bincount(flat_bins, other_weights.ravel()).reshape(
                    -1, NUM_BINS
                )
            return weights.take(first_cell, axis=0) + other_weights

        gain = np.zeros(len(nodes))
        child_weights = np.zeros((len(node), 2))
        feature = np.zeros_like(nodes)
        split_bin = np.zeros_like(nodes)
        for candidate, histogram in zip(features[:, first_cell], histograms):
            left = histogram.cumsum(axis=1)
            right = left[:, -1:] - left
            left_size = sum_by_node(left)
            purity, is_valid = 0.0, True
            for side, size in (
                (left, left_size),
                (right, left_size[:, -1:] - left_size),
            ):
                purity = purity + sum_by_node(side**2) / np.maximum(size, 1e-300)
                is_valid = is_valid & (size >= self.rules.min_split / 2)
            # The last bin means no split. A split must beat it by more than floating-point error.
            parent_purity = purity[:, -1]
            gains = np.where(is_valid, purity - parent_purity[:, None], 0.0)
            best_bin = gains.argmax(axis=1)
            best_gain = gains[nodes, best_bin]
            improved = best_gain > np.maximum(gain, parent_purity * 1e-14)
            gain[improved], feature[improved], split_bin[improved] = (
                best_gain[improved],
                candidate[improved],
                best_bin[improved],
            )
            cells = np.flatnonzero(improved[node])
            split_idx = cells, best_bin[node[cells]]
            child_weights[cells] = np.column_stack([left[split_idx], right[split_idx]])
        return gain, feature, split_bin, child_weights

    def _nodes(
        self,
        place: np.ndarray,
        label: np.ndarray,
        weight: np.ndarray,
        *split_cols: np.ndarray | float,
    ) -> pa.Table:
        """Group cells into `NODE_SCHEMA` rows, given each node's feature, threshold and gain."""
        places, first_cell = np.unique(place, return_index=True)
        offsets = np.append(first_cell, len(place)).astype(np.int32)
        scalar_cols = [
            np.full(len(places), column)
            for column in (self.tree_no, places, *split_cols)
        ]
        list_cols = [
            pa.ListArray.from_arrays(offsets, column) for column in (label, weight)
        ]
        return pa.table(
            [*scalar_cols, *list_cols],
            [field.split()[0] for field in NODE_SCHEMA.split(",")],
        )


def _cell_range(cell: np.ndarray) -> tuple[slice, np.ndarray]:
    """Return the slice covering the given cell indices, and each index relative to its start."""
    last = cell.max(initial=0)
    first = cell.min(initial=last)
    return slice(first, last + 1), cell - first


def grow_branch(level: Level, blocks: list[Rows]) -> Iterator[pa.RecordBatch]:
    """Yield all nodes from `level` down, given all examples that reach it. Consumes `blocks`."""
    node_tables = []
    # Histogram subtraction is only free of rounding errors for integer weights.
    if all(
        (np.minimum(rows.weight, 2**24).round() == rows.weight).all() for rows in blocks
    ):
        node_tables, level, blocks = _split_large_nodes(level, blocks)
    while len(level.place):
        histograms = level.empty_histograms()
        for rows in blocks:
            level.tally(rows, histograms)
        nodes, next_level = level.split(histograms)
        node_tables.append(nodes)
        level, blocks = next_level, _coalesce_blocks(
            map(level.descend, _drain_blocks(blocks))
        )
    yield from pa.concat_tables(node_tables).combine_chunks().to_batches(100_000)


def _split_large_nodes(
    level: Level, blocks: list[Rows]
) -> tuple[list[pa.Table], Level, list[Rows]]:
    """Finalize large nodes. Return them, plus the small nodes of all depths and their examples."""
    max_weight = max(rows.weight.max(initial=0) for rows in blocks)
    layout = WeightedWords(len(level.rules.edges), int(max_weight))
    cells = _partition_by_cell(blocks, len(level.node), layout)
    counts = np.array([layout.count(examples) for examples in cells], float)
    node_tables, small_cells = [], {}
    while len(level.place):
        is_large = (
            np.bincount(level.node, [len(examples) - LARGE_CELL for examples in cells])
            >= 0
        )
        for cell in np.flatnonzero(~is_large[level.node]):
            small_cells[int(level.place[level.node[cell]]), int(level.label[cell])] = (
                cells[cell]
            )
        nodes, next_level = level.split(level.choose(counts), is_large)
        cells, counts = level.divide(cells, counts, layout)
        node_tables.append(nodes)
        level = next_level

    keys = sorted(small_cells)
    place, label = np.array(keys, int).reshape(-1, 2).T
    level = Level(
        level.rules, level.tree_no, *np.unique(place, return_inverse=True), label
    )
    chunks = (
        Rows(examples, np.full(len(examples), cell), layout.weights(examples))
        for cell, examples in enumerate(map(small_cells.pop, keys))
    )
    return node_tables, level, _coalesce_blocks(chunks)


def _partition_by_cell(
    blocks: list[Rows], num_cells: int, layout: WeightedWords
) -> list[np.ndarray]:
    """Partition examples by cell, packing their weights into their words."""
    partitions = [[] for _ in range(num_cells)]
    for rows in _drain_blocks(blocks):
        order = rows.cell.astype(np.min_scalar_type(num_cells)).argsort(kind="stable")
        examples = layout.join(rows.words, rows.weight).take(order, axis=0)
        ends = np.bincount(rows.cell, minlength=num_cells).cumsum()
        for partition, chunk in zip(partitions, np.split(examples, ends)):
            partition.append(chunk)
    return [layout.merge(np.concatenate(partition)) for partition in partitions]


def _drain_blocks(blocks: list[Rows]) -> Iterator[Rows]:
    """Yield blocks in order, removing each from the list so its memory can be freed."""
    while blocks:
        yield blocks.pop(0)


def _coalesce_blocks(chunks: Iterable[Rows]) -> list[Rows]:
    """Coalesce adjacent chunks into blocks large enough to amortize per-block overhead."""
    blocks, pending, size = [], [], 0

    def concat_pending() -> Rows:
        columns = zip(*((rows.words, rows.cell, rows.weight) for rows in pending))
        return pending[0] if len(pending) == 1 else Rows(*map(np.concatenate, columns))

    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk.cell)
        if size >= CACHED_ROWS // 2:
            blocks.append(concat_pending())
            pending, size = [], 0
    return [*blocks, concat_pending()] if pending else blocks


def add_votes(
    tree: pa.Table,
    readings: BinnedReadings | np.ndarray,
    votes: np.ndarray,
    stride: int = CACHED_ROWS,
) -> None:
    """Add each reading's leaf class probabilities to `votes`. Nodes must be sorted by `place`.

    Reuse one `BinnedReadings` for all trees of a forest so that values are compared only once.
    """
    if isinstance(readings, np.ndarray):
        readings = BinnedReadings(readings)
    feature = tree["feature_no"].to_numpy()
    is_split = feature != LEAF
    split_bin = readings.cuts(feature, tree["threshold"].to_numpy())
    feature = np.where(is_split, feature, 0)
    # Leaves point to themselves, so finished readings only need to be filtered out periodically.
    left = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(tree)))
    # Pack each node into one integer. The low six bits are the feature's bit offset in its word.
    # Adding a bin above `split_bin` to the other bits carries from the left child to the right.
    packed_nodes = (
        left * NUM_BINS + NUM_BINS - 1 - split_bin
    ) * 64 + feature % FEATURES_PER_WORD * BITS_PER_BIN
    labels, weights = (tree[name].combine_chunks() for name in ("labels", "weights"))
    cell_counts = labels.value_lengths().to_numpy()
    first_cell = cell_counts.cumsum() - cell_counts
    label = labels.flatten().to_numpy()
    weight = weights.flatten().to_numpy()
    proba = weight / np.add.reduceat(weight, first_cell).repeat(cell_counts)
    dense_proba = None
    if len(tree) <= len(votes):
        dense_proba = np.zeros((len(tree), votes.shape[1]))
        dense_proba[np.arange(len(tree)).repeat(cell_counts), label] = proba

    for start in range(0, len(votes), stride):
        words = readings.words[start : start + stride]
        active = np.arange(len(words))
        leaf = np.zeros_like(active)
        node = np.zeros_like(active)
        while len(active):
            for _ in range(5):
                packed = packed_nodes.take(node)
                node = word_at(words, feature, node) >> (packed & 63)
                node &= NUM_BINS - 1
                packed >>= 6
                node += packed
                node >>= BITS_PER_BIN
            leaf[active] = node
            pending = np.flatnonzero(is_split.take(node))
            if 4 * len(pending) < 3 * len(active):
                words = words.take(pending, axis=0)
                active = active.take(pending)
                node = node.take(pending)
        if dense_proba is not None:
            votes[start : start + stride] += dense_proba.take(leaf, axis=0)
            continue
        count = cell_counts.take(leaf)
        cell = (first_cell.take(leaf) - count.cumsum() + count).repeat(count)
        cell += np.arange(len(cell))
        row_offset = (np.arange(start, start + len(leaf)) * votes.shape[1]).repeat(
            count
        )
        np.add.at(votes.ravel(), row_offset + label.take(cell), proba.take(cell))
