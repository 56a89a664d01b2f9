"""NumPy routines that tasks run on their partition: tree traversal and training of small trees."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a matrix with one row per feature, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


class Trees:
    """A forest stored as flat node arrays, with children referenced by index."""

    def __init__(self, nodes: pa.Table, features: Sequence[str]) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        node_no, left_no, right_no, n_normal, n_fault = (
            nodes[name].to_numpy()
            for name in ("node_no", "left_no", "right_no", "n_normal", "n_fault")
        )
        root_idx = np.arange(len(nodes)) - node_no
        feature_to_idx = {"": LEAF} | {name: idx for idx, name in enumerate(features)}
        self.roots = np.flatnonzero(node_no == 0)
        self.feature = np.array(
            [feature_to_idx[name] for name in nodes["feature"].to_pylist()], int
        )
        self.threshold = nodes["threshold"].to_numpy()
        self.children = np.column_stack([root_idx + left_no, root_idx + right_no])
        self.rate = n_fault / (n_normal + n_fault)

    def probabilities(self, values: np.ndarray) -> pa.Array:
        """Return each reading's mean leaf fault rate, or null if any feature is missing."""
        total = np.zeros(values.shape[1])
        for node, _, row_indices in self._walk(values):
            if self.feature[node] == LEAF:
                total[row_indices] += self.rate[node]
        return pa.array(total / len(self.roots), mask=np.isnan(values).any(axis=0))

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each reading's prediction.

        A contribution is the change in fault rate at the feature's splits, averaged over all trees.
        """
        total = np.zeros(values.shape)
        for node, parent, row_indices in self._walk(values):
            if parent is not None:
                total[self.feature[parent]][row_indices] += (
                    self.rate[node] - self.rate[parent]
                )
        return total / len(self.roots)

    def _walk(self, values: np.ndarray) -> Iterator[tuple[int, int | None, np.ndarray]]:
        """Yield nodes depth-first, each with its parent and the indices of rows that reach it."""
        all_indices = np.arange(values.shape[1])
        stack = [(root, None, all_indices) for root in self.roots[::-1]]
        while stack:
            node, parent, row_indices = stack.pop()
            yield node, parent, row_indices
            if self.feature[node] != LEAF and len(row_indices):
                left_mask = (
                    values[self.feature[node]][row_indices] <= self.threshold[node]
                )
                left, right = self.children[node]
                stack.append((right, node, row_indices.compress(~left_mask)))
                stack.append((left, node, row_indices.compress(left_mask)))


def grow_tree(
    values: np.ndarray,
    is_fault: np.ndarray,
    features: Sequence[str],
    min_samples_split: int,
    max_depth: int | None,
    rng: np.random.Generator,
) -> Iterator[dict]:
    """Grow one tree of a random forest on a bootstrap sample, and yield its nodes."""
    queue = [(rng.integers(len(is_fault), size=len(is_fault)), 0)]
    for node_no, (sample, depth) in enumerate(queue):
        labels = is_fault[sample]
        n_fault = int(labels.sum())
        node = {"feature": "", "threshold": 0.0, "left_no": LEAF, "right_no": LEAF}
        if (
            0 < n_fault < len(sample)
            and len(sample) >= min_samples_split
            and depth != max_depth
        ):
            candidates = rng.permutation(len(features))[
                : int(np.ceil(np.sqrt(len(features))))
            ]
            if split := _find_best_split(values[np.ix_(candidates, sample)], labels):
                feature = candidates[split[0]]
                threshold = split[1]
                node.update(feature=features[feature], threshold=threshold)
                node.update(left_no=len(queue), right_no=len(queue) + 1)
                left_mask = values[feature, sample] <= threshold
                queue += [
                    (sample[left_mask], depth + 1),
                    (sample[~left_mask], depth + 1),
                ]
        yield {
            "node_no": node_no,
            **node,
            "n_normal": len(sample) - n_fault,
            "n_fault": n_fault,
        }


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """Return the row of `values` and the threshold that minimize Gini impurity.

    Return None if every feature is constant.
    """
    order = values.argsort(axis=1)
    sorted_values = np.take_along_axis(values, order, axis=1)
    left_size = np.arange(1, len(labels))
    left_faults = labels[order].cumsum(axis=1)[:, :-1]
    right_faults = labels.sum() - left_faults
    purity = left_faults**2 / left_size + right_faults**2 / left_size[::-1]
    purity[sorted_values[:, :-1] == sorted_values[:, 1:]] = -1
    feature_idx, split_idx = np.unravel_index(purity.argmax(), purity.shape)
    if purity[feature_idx, split_idx] < 0:
        return None
    lower, upper = sorted_values[feature_idx, split_idx : split_idx + 2].tolist()
    midpoint = lower / 2 + upper / 2
    return int(feature_idx), midpoint if lower <= midpoint < upper else lower
