"""Build an approximate nearest-neighbour graph with NN-descent.

The graph is stored as an edge table, so no neighbour list has to fit in a single row or task. It is
initialised from the leaves of random-hyperplane trees. Each round self-joins the graph, compares
every point with its two-hop neighbours, and keeps the most similar. A *link* is an edge that meets
the similarity threshold. A list containing only links is *saturated*: more links may exist, so its
capacity doubles until it exceeds the link count. Links are never dropped once found.

Nearby points share most of their candidates, so they are grouped into *cells*. Each vector is then
shuffled once per cell that needs it instead of once per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.llm.texts import Batches
from rotorwatch.operators.joins import join_lookup
from rotorwatch.session import get_parallelism, stored
from rotorwatch.shipping import ship_library

_NEIGHBOUR_SCHEMA = "node long, neighbour long, cosine double"
_AUDIT_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class NNDescentSettings:
    """Similarity threshold and search parameters for NN-descent."""

    threshold: float = 0.98
    # Initial capacity of a neighbour list, which grows when the list is saturated.
    neighbours: int = 16
    # Minimum similarity for a neighbour. Less similar points are poor sources of candidates.
    horizon: float = 0.5
    # Target leaf size, and the probability that a link's endpoints share a leaf in at least one
    # tree (unless the leaf is oversized and gets split). These determine the number of trees.
    leaf_points: int = 256
    seed_recall: float = 0.999
    tile_points: int = 1_024
    max_rounds: int = 12
    # Retry with new trees while recall on a sample of `audit_points` is below `target_recall`.
    audit_points: int = 1_000
    target_recall: float = 0.99
    max_attempts: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.horizon > self.threshold:
            raise ValueError(
                "the threshold must lie in (0, 1], and not below the horizon"
            )


@dataclass(frozen=True)
class LinkSearchResult:
    """The links found (`node`, `neighbour`, `cosine`), in both directions, and estimated recall."""

    edges: DataFrame
    recall: float


def find_links(
    points: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> LinkSearchResult:
    """Find pairs of points with the same label whose cosine similarity meets the threshold.

    `points` must be a materialised DataFrame of unique `node` ids, each with a `label` and a
    finite, non-zero `vector`. Vectors of different dimensions are never linked.
    """
    ship_library(points.sparkSession)
    max_label_size = points.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    depth = max(0, math.ceil(math.log2(max_label_size / settings.leaf_points)))
    graph, current_round = None, 0
    for attempt in range(settings.max_attempts):
        candidates = _find_leaf_neighbours(points, depth, attempt, settings)
        for rounds_left in reversed(range(settings.max_rounds + 1)):
            current_round += 1
            graph = stored(
                _update_neighbour_lists(graph, candidates, current_round, settings)
            )
            if not rounds_left or _has_converged(graph, current_round, settings):
                break
            candidates = _find_two_hop_neighbours(
                points, graph, current_round, settings
            )
        edges = graph.where(F.col("cosine") >= settings.threshold).drop("cell", "round")
        recall = audit_recall(points, edges, attempt, settings)
        if recall >= settings.target_recall:
            break
    return LinkSearchResult(edges, recall)


def audit_recall(
    points: DataFrame, edges: DataFrame, sample_seed: int, settings: NNDescentSettings
) -> float:
    """Estimate mean per-point recall by brute-force comparison of a sample against all points.

    Recall is averaged over sampled points that have true links, so one very large cluster cannot
    mask missed pairs. Returns 1 if no sampled point has a true link.
    """
    sort_key = F.xxhash64("node", F.lit(settings.seed), F.lit(sample_seed))
    sample = points.orderBy(sort_key).limit(settings.audit_points).toArrow()
    broadcast_sample = points.sparkSession.sparkContext.broadcast(sample)

    def count_true_links(batches: Batches) -> Batches:
        queries_by_dim = dict(_group_by_dimension(broadcast_sample.value))
        link_counts = {
            dim: np.zeros(len(queries), np.int64)
            for dim, queries in queries_by_dim.items()
        }
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                for dim, rows in _group_by_dimension(
                    pa.table(batch.slice(start, _AUDIT_BATCH_SIZE))
                ):
                    if dim in queries_by_dim:
                        is_similar = (
                            _cosine_similarities(queries_by_dim[dim], rows)
                            >= settings.threshold
                        )
                        link_counts[dim] += (
                            is_similar & _same_label_mask(queries_by_dim[dim], rows)
                        ).sum(axis=1)
        for dim, queries in queries_by_dim.items():
            result = pa.record_batch(
                {"node": queries["node"].to_numpy(), "links": link_counts[dim]}
            )
            yield result.filter(link_counts[dim] > 0)

    true_link_counts = points.mapInArrow(count_true_links, "node long, links long")
    sampled_nodes = points.sparkSession.createDataFrame(sample.select(["node"]))
    found_links = edges.join(F.broadcast(sampled_nodes), "node").select(
        "node", F.lit(1).alias("found")
    )
    recall_by_node = (
        true_link_counts.unionByName(found_links, allowMissingColumns=True)
        .groupBy("node")
        .agg((F.count("found") / F.sum("links")).alias("share"))
    )
    return recall_by_node.agg(F.least(F.avg("share"), F.lit(1.0))).first()[0]


def _find_leaf_neighbours(
    points: DataFrame, depth: int, attempt: int, settings: NNDescentSettings
) -> DataFrame:
    """Find each point's nearest neighbours in its leaves. Oversized leaves are split by salting."""
    same_leaf_prob = (1 - math.acos(settings.threshold) / math.pi) ** depth
    # A single tree's leaves are disjoint, so NN-descent needs a second tree to connect them.
    num_trees = 2 if depth else 1
    while 1 - (1 - same_leaf_prob) ** num_trees < settings.seed_recall:
        num_trees += 1

    @F.arrow_udf("array<long>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = np.zeros((len(vectors), num_trees), np.int64)
        indexed_vectors = pa.table({"vector": vectors, "row": np.arange(len(vectors))})
        for dim, rows in _group_by_dimension(indexed_vectors):
            rng = np.random.default_rng([settings.seed, attempt])
            sign_bits = (
                _unit_vectors(rows) @ rng.normal(size=(dim, num_trees * depth)) > 0
            )
            leaf_ids[rows["row"]] = sign_bits.reshape(len(rows), num_trees, depth) @ (
                1 << np.arange(depth)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_trees, leaf_ids.ravel()
        )

    leaf_keys = ["label", "length", "tree", "leaf"]
    assignments = points.withColumn("length", F.size("vector")).select(
        "node",
        "vector",
        "label",
        "length",
        F.posexplode(assign_leaves("vector")).alias("tree", "leaf"),
    )
    oversized_leaves = (
        assignments.groupBy(*leaf_keys)
        .count()
        .where(F.col("count") > 2 * settings.leaf_points)
    )
    assignments = join_lookup(
        assignments,
        stored(oversized_leaves),
        leaf_keys,
        "node",
        "left",
        row_counts="count",
    )
    num_salts = F.coalesce(F.ceil(F.col("count") / settings.leaf_points), F.lit(1))
    assignments = assignments.withColumn(
        "part", F.pmod(F.xxhash64("node", "tree", F.lit(attempt)), num_salts)
    )

    def search_leaf(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        limits = np.full(len(rows), settings.neighbours)
        return _select_top_candidates(
            rows, rows, _cosine_similarities(rows, rows), limits, settings
        )

    repartitioned = assignments.repartition(
        get_parallelism(points.sparkSession), *leaf_keys, "part"
    )
    return repartitioned.groupBy(*leaf_keys, "part").applyInArrow(
        search_leaf, _NEIGHBOUR_SCHEMA
    )


def _find_two_hop_neighbours(
    points: DataFrame, graph: DataFrame, current_round: int, settings: NNDescentSettings
) -> DataFrame:
    """Find each point's top candidates two hops from its cell, where at least one hop is new."""
    first_hops = graph.groupBy("cell", F.col("neighbour").alias("via")).agg(
        F.max("round").alias("first_round")
    )
    second_hops = graph.select(F.col("node").alias("via"), "neighbour", "round")
    candidates = (
        first_hops.join(second_hops, "via")
        .where(F.greatest("first_round", "round") == current_round)
        .select(
            "cell", F.col("neighbour").alias("node"), F.lit(False).alias("is_member")
        )
    )
    cell_nodes = candidates.union(graph.select("cell", "node", F.lit(True)))
    cells = stored(
        cell_nodes.groupBy("cell", "node").agg(F.max("is_member").alias("is_member"))
    )

    # Split oversized cells into slices. Each pair of slices, including self-pairs, forms a tile.
    oversized_cells = stored(
        cells.groupBy("cell").count().where(F.col("count") > settings.tile_points)
    )
    num_slices = F.coalesce(F.ceil(F.col("count") / settings.tile_points), F.lit(1))
    cell_vectors = cells.join(points.select("node", "vector"), "node")
    tiles = (
        join_lookup(
            cell_vectors, oversized_cells, ["cell"], "node", "left", row_counts="count"
        )
        .withColumn("slice", F.pmod(F.xxhash64("node"), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
    )

    def search_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        members = rows.filter(rows["is_member"])
        cosines = _cosine_similarities(members, rows)
        cosines[members["other"].to_numpy()[:, None] != rows["slice"].to_numpy()] = (
            -np.inf
        )
        limits = (cosines >= settings.threshold).sum(axis=1) + settings.neighbours
        return _select_top_candidates(members, rows, cosines, limits, settings)

    tile_keys = ["cell", "low", "high"]
    repartitioned = tiles.repartition(get_parallelism(points.sparkSession), *tile_keys)
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        search_tile, _NEIGHBOUR_SCHEMA
    )


def _update_neighbour_lists(
    graph: DataFrame | None,
    candidates: DataFrame,
    current_round: int,
    settings: NNDescentSettings,
) -> DataFrame:
    """Merge candidate edges into the graph in both directions and keep each node's top neighbours.

    Each edge records the `round` in which it was added.
    """
    both_directions = F.array(
        F.struct("node", "neighbour"),
        F.struct(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")),
    )
    edges = candidates.select(
        F.inline(both_directions), "cosine", F.lit(current_round).alias("round")
    )
    if graph is not None:
        edges = edges.unionByName(graph.drop("cell"))

    rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "neighbour")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_links = F.count_if(F.col("cosine") >= settings.threshold).over(node_window)
    doublings = F.greatest(
        F.ceil(F.log2((num_links + 1) / settings.neighbours)), F.lit(0)
    )
    return (
        edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), F.min("round").alias("round"))
        .withColumn(
            "fits",
            F.row_number().over(rank_window) <= settings.neighbours * 2**doublings,
        )
        .where("fits")
        .withColumn("cell", F.least("node", F.min("neighbour").over(node_window)))
        .drop("fits")
    )


def _has_converged(
    graph: DataFrame, current_round: int, settings: NNDescentSettings
) -> bool:
    """Return whether the current round found no new links and at most 1% of edges are new."""
    is_new = F.col("round") == current_round
    num_edges, num_new_edges, num_new_links = graph.agg(
        F.count("*"),
        F.count_if(is_new),
        F.count_if(is_new & (F.col("cosine") >= settings.threshold)),
    ).first()
    return not num_new_links and num_new_edges <= num_edges / 100


def _select_top_candidates(
    queries: pa.Table,
    candidates: pa.Table,
    cosines: np.ndarray,
    limits: np.ndarray,
    settings: NNDescentSettings,
) -> pa.Table:
    """Return the top `limits[i]` candidates for each query i, with cosine >= `settings.horizon`."""
    query_idx, candidate_idx = np.nonzero(cosines >= settings.horizon)
    candidate_idx = candidate_idx[
        np.lexsort((-cosines[query_idx, candidate_idx], query_idx))
    ]
    in_top_k = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < limits[query_idx]
    )
    query_idx = query_idx[in_top_k]
    candidate_idx = candidate_idx[in_top_k]
    return pa.table(
        {
            "node": queries["node"].to_numpy()[query_idx],
            "neighbour": candidates["node"].to_numpy()[candidate_idx],
            "cosine": cosines[query_idx, candidate_idx],
        }
    )


def _cosine_similarities(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Compute pairwise cosine similarities in double precision, with self-pairs set to -inf."""
    if not len(queries):
        return np.zeros((0, len(candidates)))
    cosines = _unit_vectors(queries) @ _unit_vectors(candidates).T
    cosines[queries["node"].to_numpy()[:, None] == candidates["node"].to_numpy()] = (
        -np.inf
    )
    return cosines


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _same_label_mask(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    labels = pc.unique(queries["label"])
    query_codes, candidate_codes = (
        pc.index_in(t["label"], labels).fill_null(-1) for t in (queries, candidates)
    )
    return query_codes.to_numpy()[:, None] == candidate_codes.to_numpy()


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    for dim in np.unique(dims):
        yield int(dim), rows.filter(dims == dim)
