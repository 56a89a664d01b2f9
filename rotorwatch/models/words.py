"""Bit-packing of binned examples into 64-bit words.

NumPy copies and compares words much faster than rows of bytes. Each word holds the bin indices of
twelve features, five bits each. A packed array has one row of words per example.
"""

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS_PER_BIN = 5
# Number of bins per feature. Bins have roughly equal weight, and splits fall on bin edges.
NUM_BINS = 1 << BITS_PER_BIN
FEATURES_PER_WORD = 12
# Number of examples per batch, sized to fit in the CPU cache.
CACHED_ROWS = 16_384
# Maximum number of features whose bins fit in half a word.
_FEW_FEATURES = 6


def words_per_example(features: int) -> int:
    """Return the number of words needed to store one example."""
    return math.ceil(features / FEATURES_PER_WORD)


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Pack each example's bin indices into words."""
    words = np.zeros((len(bins), words_per_example(bins.shape[1])), np.int64)
    for feature, column in enumerate(bins.T):
        words[:, feature // FEATURES_PER_WORD] |= (
            column.astype(np.int64) << feature % FEATURES_PER_WORD * BITS_PER_BIN
        )
    return words


def unpack_bins(words: np.ndarray, features: int) -> np.ndarray:
    """Unpack the bin indices into a byte array with one row per feature."""
    columns = np.empty((features, len(words)), np.uint8)
    for feature, column in enumerate(columns):
        column[:] = (
            words[:, feature // FEATURES_PER_WORD]
            >> feature % FEATURES_PER_WORD * BITS_PER_BIN
            & NUM_BINS - 1
        )
    return columns


def bins_at(words: np.ndarray, features: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each example `i`, return its bin for feature `features[indices[i]]`."""
    bins = (features % FEATURES_PER_WORD * BITS_PER_BIN).take(indices)
    np.right_shift(word_at(words, features, indices), bins, out=bins)
    bins &= NUM_BINS - 1
    return bins


def word_at(words: np.ndarray, features: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each example `i`, return the word that holds feature `features[indices[i]]`."""
    if words.shape[1] == 1:
        return words[:, 0]
    return words.take(
        np.arange(0, words.size, words.shape[1])
        + features.take(indices) // FEATURES_PER_WORD
    )


class WeightedWords:
    """Encoding of integer example weights in the last word's high bits, or in an extra word."""

    def __init__(self, features: int, max_weight: int) -> None:
        self._word, slot = np.divmod(np.arange(features), FEATURES_PER_WORD)
        self._shift = slot * BITS_PER_BIN
        used_bits = int(self._shift[-1]) + BITS_PER_BIN
        self._weight_shift = (
            used_bits if used_bits + max_weight.bit_length() < 64 else 0
        )
        self._first_bin = np.arange(0, features * NUM_BINS, NUM_BINS)[:, None]

    def join(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a copy of `words` with the weights packed in."""
        if self._weight_shift == 0:
            return np.column_stack([words, weights.astype(np.int64)])
        examples = words.copy()
        examples[:, -1] |= weights.astype(np.int64) << self._weight_shift
        return examples

    def weights(self, examples: np.ndarray) -> np.ndarray:
        """Extract the weights packed by `join`."""
        return (examples[:, -1] >> self._weight_shift).astype(float)

    def merge(self, examples: np.ndarray) -> np.ndarray:
        """Deduplicate examples with identical bins, summing their weights.

        Applies only with few features, where duplicates are common, and if no sum can overflow.
        """
        shift = self._weight_shift
        if len(self._word) > _FEW_FEATURES or self.weights(examples).sum() >= 2 ** (
            63 - shift
        ):
            return examples
        sort_keys = (examples[:, 0] & (1 << shift) - 1) << 32 | examples[:, 0] >> shift
        sort_keys.sort()
        bins = sort_keys >> 32
        starts = np.flatnonzero(np.diff(bins, prepend=-1))
        return (
            bins[starts] | np.add.reduceat(sort_keys & 2**32 - 1, starts) << shift
        )[:, None]

    def count(self, examples: np.ndarray) -> np.ndarray:
        """Return the weighted bin histogram of each feature."""
        num_features = len(self._word)
        if len(examples) < NUM_BINS**2:
            bin_indices = examples.T[self._word] >> self._shift[:, None] & NUM_BINS - 1
            bin_indices += self._first_bin
            weights = self.weights(examples)[None].repeat(num_features, axis=0)
            return np.bincount(
                bin_indices.ravel(), weights.ravel(), num_features * NUM_BINS
            ).reshape(-1, NUM_BINS)
        # Joint histograms of feature pairs halve the number of passes over large inputs.
        pair_hists = np.zeros((math.ceil(num_features / 2), NUM_BINS**2))
        for start in range(0, len(examples), CACHED_ROWS):
            batch = examples[start : start + CACHED_ROWS]
            weights = self.weights(batch)
            for pair_hist, word, shift in zip(
                pair_hists, self._word[::2], self._shift[::2]
            ):
                np.add.at(pair_hist, batch[:, word] >> shift & NUM_BINS**2 - 1, weights)
        pair_hists = pair_hists.reshape(-1, NUM_BINS, NUM_BINS)
        ones = np.ones(NUM_BINS)
        return np.hstack([ones @ pair_hists, pair_hists @ ones]).reshape(-1, NUM_BINS)[
            :num_features
        ]


def exceeds_bin(words: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
    """Return a mask of the examples whose bin for `feature` is greater than `split_bin`."""
    shift = feature % FEATURES_PER_WORD * BITS_PER_BIN
    return (
        words[:, feature // FEATURES_PER_WORD] & (NUM_BINS - 1) << shift
    ) > split_bin << shift


class BinnedReadings:
    """Readings packed into `words` and binned incrementally as thresholds are registered.

    A value's bin is the number of registered thresholds that it exceeds. The trees of a forest
    share their bin edges, so each feature has fewer than `NUM_BINS` distinct thresholds in total.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._columns = np.ascontiguousarray(values.T)
        self._edges = [np.empty(0)] * values.shape[1]
        self.words = np.zeros(
            (len(values), words_per_example(values.shape[1])), np.int64
        )

    def cuts(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Register a tree's thresholds, and return the last bin that goes left at each node."""
        split_bins = np.full(len(features), NUM_BINS - 1)
        for feature, (column, known_edges) in enumerate(
            zip(self._columns, self._edges)
        ):
            nodes = np.flatnonzero(features == feature)
            for edge in set(np.unique(thresholds[nodes]).tolist()).difference(
                known_edges.tolist()
            ):
                self.words[:, feature // FEATURES_PER_WORD] += (
                    column > edge
                ) << feature % FEATURES_PER_WORD * BITS_PER_BIN
                self._edges[feature] = np.union1d(self._edges[feature], edge)
            split_bins[nodes] = self._edges[feature].searchsorted(thresholds[nodes])
        return split_bins
