"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node partitions points by their distance to a vantage point. By the triangle inequality, the
two points of a close pair differ in that distance by at most the search radius. The inner branch
takes distances up to `boundary + radius` and the outer branch those above `boundary`, so every
close pair shares at least one branch. Points that share no branch are never compared.

Over all 64 bits, distances concentrate so tightly around 32 that a radius of 4 puts over a third of
the points into both branches, and the tree prunes almost nothing. The radius is therefore divided
among several trees, each measuring distance on its own block of bits: a pair within 4 bits differs
by at most one bit in at least one of three blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

_LEAF_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 20
_VANTAGE_POINT_ATTEMPTS = 4
# A split must leave at most this fraction of a node's pairs to be compared.
_MAX_SPLIT_FRACTION = 0.9


@dataclass(frozen=True)
class BitBlock:
    """The bit mask and search radius for one tree."""

    mask: int
    radius: int

    def sides(
        self, points: np.ndarray, vantage: np.ndarray, boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. A point may be in both."""
        distances = self._distances(points, vantage)
        return distances <= boundary + self.radius, distances > boundary

    def choose_split(self, points: np.ndarray) -> tuple[np.uint64, int] | None:
        """Return a vantage point and boundary that prune pairs, or None if points are too dense."""
        for vantage in points[:: ceil(len(points) / _VANTAGE_POINT_ATTEMPTS)]:
            counts = np.bincount(
                self._distances(points, vantage), minlength=65 + self.radius
            )
            cdf = np.cumsum(counts) / len(points)
            pair_fractions = cdf[self.radius :] ** 2 + (1 - cdf[:65]) ** 2
            if pair_fractions.min() <= _MAX_SPLIT_FRACTION:
                return vantage, int(pair_fractions.argmin())
        return None

    def _distances(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


def build_bit_blocks(max_distance: int) -> list[BitBlock]:
    """Build disjoint blocks so that any pair within `max_distance` is within one block's radius."""
    count = max_distance // 2 + 1
    masks = (
        sum(1 << bit for bit in range(offset, 64, count)) for offset in range(count)
    )
    return [BitBlock(mask, max_distance // count) for mask in masks]


class ShardTree:
    """The upper levels of a tree, built from a sample. Its leaves are shards searched by tasks.

    The sample only affects shard balance. A cluster that no vantage point can split is
    hash-partitioned into slices, and each pair of slices forms a shard, so the search stays exact.
    """

    def __init__(
        self, block: BitBlock, sample: np.ndarray, samples_per_shard: float
    ) -> None:
        self.block = block
        nodes, node_points = [], [sample]
        for node_id, points in enumerate(node_points):
            node_points[node_id] = None
            split = (
                block.choose_split(points) if len(points) > samples_per_shard else None
            )
            if split is None:
                nodes.append((0, 0, 0, max(2, ceil(len(points) / samples_per_shard))))
            else:
                nodes.append((*split, len(node_points), 0))
                node_points += [points[mask] for mask in block.sides(points, *split)]
        fields = [
            ("vantage", "u8"),
            ("boundary", "i2"),
            ("inner", "i4"),
            ("slices", "i4"),
        ]
        self._nodes = np.array(nodes, dtype=fields)

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield shard assignments as arrays of indices in `points`, leaf IDs and slice pair IDs."""
        rows = np.arange(len(points))
        ids = np.zeros(len(points), dtype=np.int64)
        while len(rows):
            nodes = self._nodes[ids]
            is_leaf = nodes["slices"] > 0
            yield from self._slice_pairs(points, rows[is_leaf], ids[is_leaf])
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            inner, outer = self.block.sides(
                points[rows], nodes["vantage"], nodes["boundary"]
            )
            rows = np.concatenate([rows[inner], rows[outer]])
            ids = np.concatenate(
                [nodes["inner"][inner], nodes["inner"][outer] + 1], dtype=np.int64
            )

    def _slice_pairs(
        self, points: np.ndarray, rows: np.ndarray, leaf_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        num_slices = self._nodes["slices"][leaf_ids].astype(np.int64)
        hashes = (points[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).view(
            np.int64
        )
        slice_id = hashes * num_slices >> 32
        for offset in range(1, num_slices.max(initial=0)):
            other_id = (slice_id + offset) % num_slices
            in_range = offset < num_slices
            pair_ids = np.minimum(slice_id, other_id) * num_slices + np.maximum(
                slice_id, other_id
            )
            yield rows[in_range], leaf_ids[in_range], pair_ids[in_range]


def find_close_index_pairs(
    points: np.ndarray, block: BitBlock, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the lower tree levels for one shard and yield index pairs within `max_distance`.

    Every such pair that is also within the block's radius is yielded at least once.
    """
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        members = points[rows]
        split = block.choose_split(members) if len(rows) > _LEAF_SIZE else None
        if split is not None:
            stack += [rows[mask] for mask in block.sides(members, *split)]
            continue
        step = _COMPARISON_BATCH_SIZE // (len(rows) + 1) + 1
        for start in range(0, len(rows), step):
            distances = np.bitwise_count(
                members[start : start + step, None] ^ members[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(rows) - start
            )
            is_ordered = left < right
            if is_ordered.any():
                yield rows[start + left[is_ordered]], rows[start + right[is_ordered]]
