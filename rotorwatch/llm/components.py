"""Connected components for graphs of any size, identified by their smallest node id.

Each task first contracts its local edges to stars. If too many edges remain, every node is merged
into its minimum-rank neighbour and the contracted graph is solved recursively. The rank alternates
between the id, which collapses stars in one round, and a hash, which shortens chains by a constant
factor.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.texts import Batches
from rotorwatch.operators.joins import join_lookup
from rotorwatch.session import stored
from rotorwatch.shipping import ship_library

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a materialized DataFrame of `node` and `component_id`, the smallest reachable id.

    `edges_df` holds undirected edges as `left` and `right` ids and may contain duplicates. Nodes
    whose id equals their component id are omitted. Each task buffers at most roughly
    `edges_per_task` edges at a time.
    """
    ship_library(edges_df.sparkSession)
    return _compute_components(edges_df, edges_per_task, depth=0)


def _compute_components(
    edges_df: DataFrame, edges_per_task: int, depth: int
) -> DataFrame:
    stars_df = stored(_contract_to_stars(edges_df, edges_per_task))
    if stars_df.count() <= edges_per_task:
        return stored(
            _contract_to_stars(stars_df.coalesce(1), edges_per_task).toDF(
                "node", "component_id"
            )
        )

    leaders_df = stored(_select_leaders(stars_df, depth))
    contracted_df = stars_df
    for src, dst in (("left", "right"), ("right", "left")):
        joined_df = join_lookup(
            contracted_df, leaders_df.withColumnRenamed("node", src), [src], dst
        )
        contracted_df = joined_df.select(F.col("leader").alias(src), dst)
    roots_df = _compute_components(
        contracted_df.distinct(), edges_per_task, depth + 1
    ).toDF("leader", "root")

    with_roots_df = join_lookup(leaders_df, roots_df, ["leader"], "node", "left")
    members_df = stored(
        with_roots_df.select("node", F.coalesce("root", "leader").alias("root"))
    )
    min_ids_df = stored(
        members_df.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    result_df = join_lookup(members_df, min_ids_df, ["root"], "node").select(
        "node", "component_id"
    )
    return stored(result_df.where("node != component_id"))


def _select_leaders(edges_df: DataFrame, depth: int) -> DataFrame:
    """Select each node's leader: the minimum-rank node among itself and its neighbours."""
    endpoints = F.array("left", "right")
    rank = F.xxhash64("neighbour", F.lit(depth)) if depth % 2 else F.col("neighbour")
    return (
        edges_df.withColumn("node", F.explode(endpoints))
        .select("node", F.explode(endpoints).alias("neighbour"))
        .groupBy("node")
        .agg(F.min_by("neighbour", rank).alias("leader"))
    )


def _contract_to_stars(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each task's edges with an edge from every node to its local component's minimum."""

    def contract_partition(batches: Batches) -> Batches:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count > edges_per_task:
                yield _build_star_links(pa.concat_batches(buffer))
                buffer, row_count = [], 0
        if buffer:
            yield _build_star_links(pa.concat_batches(buffer))

    non_loop_edges_df = edges_df.select("left", "right").where(
        F.col("left") != F.col("right")
    )
    return non_loop_edges_df.mapInArrow(contract_partition, "left long, right long")


def _build_star_links(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, indices = np.unique(
        np.concatenate([edges["left"], edges["right"]]), return_inverse=True
    )
    union_find = Forest(len(nodes))
    union_find.link(*indices.reshape(2, -1))
    return union_find.stars(nodes)


class Forest:
    """Vectorized union-find over the indices 0 to `size - 1`."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing `left[i]` and `right[i]` for every i."""
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parents, left, right)

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents[indices]
        while not np.array_equal(grandparents := self._parents[parents], parents):
            self._parents[indices] = parents = grandparents
        return parents

    def stars(self, ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root's id to the id of its set's root (the lowest index)."""
        indices = np.arange(len(ids))
        roots = self._roots(indices)
        is_non_root = roots != indices
        return pa.record_batch(
            {"left": ids[is_non_root], "right": ids[roots[is_non_root]]}
        )
