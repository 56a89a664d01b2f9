"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# Sentinel that pads both ends of every word and is never merged.
_BOUNDARY_ID = -1


class PairMerges:
    """BPE merge rules, given as (left id, right id, merged id) in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        pairs = pd.Index(_pair_keys(left, right))
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = merged[keep_mask]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the fully merged token ids of each word `symbols[offsets[i]:offsets[i + 1]]`.

        Words of equal length are processed as rows of a matrix. Each merges its lowest-ranked pair
        (leftmost on ties) and is then batched with the words that are one symbol shorter.
        """
        lengths = np.diff(offsets)
        max_len = lengths.max(initial=0)
        ids = np.full(len(symbols), _BOUNDARY_ID, np.int32)
        starts = np.empty(0, np.int64)
        words = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for length in range(max_len, 0, -1):
            new_starts = offsets[:-1][lengths == length]
            padded = np.full((len(new_starts), length + 2), _BOUNDARY_ID, np.int32)
            padded[:, 1:-1] = symbols[new_starts[:, None] + np.arange(length)]
            starts = np.concatenate([starts, new_starts])
            words = np.concatenate([words, padded])
            ranks = np.concatenate([ranks, self._ranks(padded[:, :-1], padded[:, 1:])])

            best_pos = ranks.view(np.uint32).argmin(axis=1)
            is_done = ranks[np.arange(len(best_pos)), best_pos] < 0
            ids[starts[is_done, None] + np.arange(length)] = words[is_done, 1:-1]
            starts = starts[~is_done]
            words, ranks = self._merge_at(
                best_pos[~is_done], words[~is_done], ranks[~is_done]
            )
        token_indices = np.flatnonzero(ids != _BOUNDARY_ID)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_indices, offsets), ids[token_indices]
        )

    def _merge_at(
        self, positions: np.ndarray, words: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row, recomputing ranks only for the two adjacent pairs."""
        row = np.arange(len(positions))
        merged = self._merged[ranks[row, positions]]
        is_before = np.arange(ranks.shape[1]) < positions[:, None]
        words = np.where(is_before, words[:, :-1], words[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        words[row, positions] = merged
        ranks[row, positions - 1] = self._ranks(words[row, positions - 1], merged)
        ranks[row, positions] = self._ranks(merged, words[row, positions + 1])
        return words, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or -1 (which sorts last as unsigned) if it has no rule."""
        ranks = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return ranks.astype(np.int32).reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as a unique key. The odd multiplier exceeds any id and spreads the hashes."""
    return left.astype(np.int64) * 2_654_435_761 + right
