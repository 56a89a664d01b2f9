"""Train a fleet-wide random forest on Spark, each tree on a bootstrap sample of all examples.

Nodes with too many examples for one task (the trunk) are split level by level, using histograms
aggregated across the cluster. The examples of each smaller node are shuffled to a single task,
which grows the whole subtree (a branch). The driver handles only the few large nodes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorwatch.models.levels import (
    NODE_SCHEMA,
    Level,
    Rows,
    TreeParams,
    compute_bin_edges,
    summarize_quantiles,
    grow_branch,
    pack,
)
from rotorwatch.models.trunks import Block, Trunk
from rotorwatch.models.words import NUM_BINS, words_per_example
from rotorwatch.session import materialize, materialize_and_release, get_parallelism

# Sized so that a block can be processed within the CPU cache.
EXAMPLES_PER_BLOCK = 50_000
# Per-task memory budget for packed examples. Each uses its packed words plus up to eight bytes.
BYTES_PER_TASK = 128 << 20
_POINTS_PER_BLOCK = 1_024
# Each wave shuffles enough bootstrap samples to fill about this many tasks per core.
_TASKS_PER_WAVE = 4
# For this many final levels, aggregating histograms is cheaper than shuffling the examples.
_MAX_FINISHING_LEVELS = 4

_BLOCK_SCHEMA = "block bigint, bins binary, labels binary, weights binary"
_BRANCH_SCHEMA = f"branch bigint, {_BLOCK_SCHEMA}"

# Maps each tree number to the nodes split across the cluster and those deferred to single tasks.
_Trunks = dict[int, Trunk]


def grow_forest(
    examples: DataFrame,
    num_examples: int,
    trees: int,
    classes: int,
    min_split: int,
    max_depth: int,
    seed: int,
) -> DataFrame:
    """Train a forest and return its nodes as a DataFrame with `NODE_SCHEMA`.

    `examples` has `num_examples` rows with `hash`, `label`, `weight` and the feature columns.
    Bootstrap sampling uses row positions determined by the hash, so the same seed produces the
    same forest regardless of input partitioning.
    """
    spark = examples.sparkSession
    features = examples.drop("hash", "label", "weight").columns
    num_blocks = math.ceil(num_examples / EXAMPLES_PER_BLOCK)
    by_block = (
        examples.withColumn("block", F.pmod("hash", F.lit(num_blocks)).cast("int"))
        .repartitionById(min(num_blocks, get_parallelism(spark)), "block")
        .groupBy("block")
    )
    rules = TreeParams(
        _edges(by_block, features), classes, min_split, max_depth, seed % 2**64
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hash")
        bins = [
            edges.searchsorted(rows[name].to_numpy())
            for edges, name in zip(rules.edges, features)
        ]
        packed = pack(
            np.column_stack(bins), rows["label"].to_numpy(), rows["weight"].to_numpy()
        )
        return pa.Table.from_pylist([{"block": rows["block"][0].as_py(), **packed}])

    blocks = by_block.applyInArrow(pack_block, _BLOCK_SCHEMA)
    capacity = BYTES_PER_TASK // (8 * words_per_example(len(features)) + 8)
    if num_examples <= capacity:
        return _grow_from_roots(blocks, rules, trees)
    blocks = materialize(blocks)
    trunks, trunk_nodes = _grow_trunks(blocks, rules, trees, capacity)
    # Each tree shuffles its own sample, so training all trees at once would fill executor disks.
    wave_size = math.ceil(
        _TASKS_PER_WAVE
        * spark.sparkContext.defaultParallelism
        * capacity
        / num_examples
    )
    pending_trees = [tree_no for tree_no, trunk in trunks.items() if trunk.exits]
    node_dfs = [spark.createDataFrame(trunk_nodes, StructType.fromDDL(NODE_SCHEMA))]
    for start in range(0, len(pending_trees), wave_size):
        wave = {
            tree_no: trunks[tree_no]
            for tree_no in pending_trees[start : start + wave_size]
        }
        node_dfs.append(materialize_and_release(_grow_branches(blocks, rules, wave)))
    return reduce(DataFrame.union, node_dfs)


def _edges(by_block: GroupedData, features: list[str]) -> np.ndarray:
    """Compute each feature's bin edges by merging per-block quantile summaries."""

    def summarize_block(rows: pa.Table) -> pa.Table:
        weights, summaries = rows["weight"].to_numpy(), []
        for name in features:
            value, weight = summarize_quantiles(
                rows[name].to_numpy(), weights, _POINTS_PER_BLOCK
            )
            summaries.append(
                {"name": [name] * len(value), "value": value, "weight": weight}
            )
        return pa.concat_tables(map(pa.table, summaries))

    def merge_summaries(quantiles: pa.Table) -> pa.Table:
        quantiles = quantiles.sort_by("weight")
        edges = compute_bin_edges(
            quantiles["value"].to_numpy(), quantiles["weight"].to_numpy()
        )
        return pa.table({"name": quantiles["name"][:1], "edges": [edges]})

    quantiles = by_block.applyInArrow(
        summarize_block, "name string, value double, weight double"
    )
    merged = quantiles.groupBy("name").applyInArrow(
        merge_summaries, "name string, edges array<double>"
    )
    edges = dict(merged.collect())
    return np.array([edges[name] for name in features])


def _grow_from_roots(blocks: DataFrame, rules: TreeParams, trees: int) -> DataFrame:
    """Grow each tree in a single task, for training sets that fit in one task's memory.

    Trees assigned to the same task share one copy of the blocks.
    """
    num_tasks = min(trees, blocks.sparkSession.sparkContext.defaultParallelism)

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replicated_blocks = (block for batch in batches for block in batch.to_pylist())
        for task_id, group in groupby(replicated_blocks, itemgetter("task")):
            task_blocks = list(group)
            for tree_no in range(task_id, trees, num_tasks):
                samples = [
                    Rows.unpack(block, (rules.seed, tree_no)) for block in task_blocks
                ]
                yield from grow_branch(Level.at(rules, tree_no), samples)

    return (
        blocks.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1))))
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("task", "block")
        .mapInArrow(grow_trees, NODE_SCHEMA)
    )


def _grow_trunks(
    blocks: DataFrame, rules: TreeParams, trees: int, capacity: int
) -> tuple[_Trunks, pa.Table]:
    """Split all nodes with more than `capacity` examples, using one pass per tree level.

    Nodes within a few levels of the depth limit are split the same way, regardless of size.
    """
    trunks = {tree_no: Trunk() for tree_no in range(trees)}
    levels = [Level.at(rules, tree_no) for tree_no in range(trees)]
    node_tables = []
    while levels:
        next_levels = []
        for level, sums in zip(
            levels, _aggregate_histograms(blocks, rules, trunks, levels)
        ):
            sizes, weights = np.split(sums, [len(level.place)])
            histograms = weights.reshape(level.empty_histograms().shape)
            should_split = (sizes > capacity) | (
                level.place << _MAX_FINISHING_LEVELS >> rules.max_depth > 0
            )
            nodes, next_level = level.split(histograms, should_split)
            trunks[level.tree_no].extend(nodes, rules.edges)
            trunks[level.tree_no].exits += level.place[~should_split].tolist()
            node_tables.append(nodes)
            next_levels.append(next_level)
        levels = [level for level in next_levels if len(level.place)]
    return trunks, pa.concat_tables(node_tables).combine_chunks()


def _aggregate_histograms(
    blocks: DataFrame, rules: TreeParams, trunks: _Trunks, levels: list[Level]
) -> list[np.ndarray]:
    """Return one flat array per level: the example count of each node, then the histograms."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [
            (np.zeros(len(level.place)), level.empty_histograms()) for level in levels
        ]
        for block in (
            Block(block, rules) for batch in batches for block in batch.to_pylist()
        ):
            for level, (sizes, histograms) in zip(levels, sums):
                block.tally(trunks[level.tree_no], level, sizes, histograms)
        for level_index, level_sums in enumerate(sums):
            values = np.concatenate(level_sums, axis=None)
            keys = {
                "level": np.full(len(values), level_index),
                "slot": np.arange(len(values)),
            }
            yield pa.record_batch({**keys, "sum": values})

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "level bigint, slot bigint, sum double"
    )
    totals = (
        partial_sums.groupBy("level", "slot").agg(F.sum("sum").alias("sum")).toArrow()
    )
    totals = totals.sort_by([("level", "ascending"), ("slot", "ascending")])
    return np.split(
        totals["sum"].to_numpy(), np.flatnonzero(totals["slot"].to_numpy() == 0)[1:]
    )


def _grow_branches(blocks: DataFrame, rules: TreeParams, trunks: _Trunks) -> DataFrame:
    """Route examples through each tree's trunk, then grow each remaining branch in its own task."""
    branches = [
        (tree_no, node_id)
        for tree_no, trunk in trunks.items()
        for node_id in trunk.exits
    ]
    branch_ids = {branch: branch_id for branch_id, branch in enumerate(branches)}

    def route_to_branches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            Block(block, rules) for batch in batches for block in batch.to_pylist()
        ):
            for tree_no, trunk in trunks.items():
                chunks = [
                    {
                        "branch": branch_ids[tree_no, node_id],
                        "block": block.number,
                        **rows.pack(),
                    }
                    for node_id, rows in block.leaving(trunk, tree_no)
                ]
                if chunks:
                    yield pa.RecordBatch.from_pylist(chunks)

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for branch_id, group in groupby(chunks, itemgetter("branch")):
            root = Level.at(rules, *branches[branch_id])
            yield from grow_branch(root, list(map(Rows.unpack, group)))

    return (
        blocks.mapInArrow(route_to_branches, _BRANCH_SCHEMA)
        .repartitionById(max(len(branches), 1), F.col("branch").cast("int"))
        .sortWithinPartitions("branch", "block")
        .mapInArrow(grow_subtrees, NODE_SCHEMA)
    )
