"""A forest stored as a table with one row per tree node, the format of externally trained models.

A reading goes to `left_no` if its value is at most the threshold, else to `right_no`. Its fault
probability is its leaf's `n_fault / (n_normal + n_fault)`, averaged over all trees.
"""

from collections.abc import Callable, Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorwatch import schema
from rotorwatch.models.forest import Forest
from rotorwatch.models.trees import LEAF, Trees, as_matrix
from rotorwatch.schema import FEATURES, MODEL_FEATURES
from rotorwatch.session import materialize
from rotorwatch.sources.folders import resolve_path

# About 80 MB in memory, at 40 bytes per node.
NODES_PER_PASS = 2_000_000


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of tree nodes."""
    return spark.read.schema(schema.FOREST_NODES_SCHEMA).parquet(
        resolve_path(spark, path, "model")
    )


def nodes_of_saved_forest(spark: SparkSession, path: str) -> DataFrame:
    """Read a fault model saved by `Forest.save` as a node table with a `features` column."""
    forest = Forest.load(spark, path)
    features = F.lit(forest.features)
    is_split = F.col("feature_no") != LEAF
    # In breadth-first order, the children of a tree's nth split are nodes 2n - 1 and 2n.
    tree_window = Window.partitionBy("tree_no").orderBy("place")
    running_window = tree_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    right_no = 2 * F.count_if(is_split).over(running_window)
    weights = F.map_from_arrays("labels", "weights")

    def get_class_count(label: int) -> Column:
        return F.coalesce(F.try_element_at(weights, F.lit(label)), F.lit(0)).cast(
            "bigint"
        )

    return forest.nodes().select(
        "tree_no",
        (F.count("*").over(running_window) - 1).alias("node_no"),
        F.coalesce(F.get(features, F.col("feature_no").cast("int")), F.lit("")).alias(
            "feature"
        ),
        "threshold",
        F.when(is_split, right_no - 1).otherwise(LEAF).alias("left_no"),
        F.when(is_split, right_no).otherwise(LEAF).alias("right_no"),
        get_class_count(0).alias("n_normal"),
        get_class_count(1).alias("n_fault"),
        features.alias("features"),
    )


def collect_trees(nodes: DataFrame) -> DataFrame:
    """Return one row per tree, with each node column collected into an array in `node_no` order.

    A task holds one tree in memory at a time; `collect_list` would hold all its trees as objects.
    """
    dtypes = dict(nodes.drop("tree_no", "node_no").dtypes)

    def collect_tree(tree: pa.Table) -> pa.Table:
        tree, offsets = tree.sort_by("node_no"), [0, len(tree)]
        arrays = [
            pa.ListArray.from_arrays(offsets, tree[name].combine_chunks())
            for name in dtypes
        ]
        return pa.table([tree["tree_no"][:1], *arrays], ["tree_no", *dtypes])

    fields_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items())
    return nodes.groupBy("tree_no").applyInArrow(
        collect_tree, f"tree_no bigint, {fields_ddl}"
    )


class NodeForest:
    """Scores readings without a shuffle: trees are shipped with tasks and run on Arrow batches.

    Thousands of nested `CASE` branches would exceed Spark's code generation limits, and a join per
    tree level would shuffle every reading once per tree. A forest with more than `nodes_per_pass`
    nodes is evaluated in batches of trees.

    A reading must have all of `features`, plus any other sensor that the forest splits on.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        nodes_per_pass: int = NODES_PER_PASS,
    ) -> None:
        self._nodes = nodes
        self._nodes_per_pass = nodes_per_pass
        num_nodes, split_features = nodes.agg(
            F.count("*"), F.collect_set("feature")
        ).first()
        if num_nodes == 0:
            raise ValueError("the forest has no nodes")
        self.features = [*features, *sorted(set(split_features) - {"", *features})]
        self._whole = (
            Trees(nodes.toArrow(), self.features)
            if num_nodes <= nodes_per_pass
            else None
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NodeForest":
        """Load a node table, using its stored `features` if present and `FEATURES` otherwise."""
        features_df = spark.read.schema("features array<string>").parquet(
            resolve_path(spark, path, "model")
        )
        metadata = features_df.dropna().first()
        return cls(read_nodes(spark, path), metadata.features if metadata else FEATURES)

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `proba`, the fault probability, which is null where a feature is missing."""

        def compute_probability(trees: Trees, weight: float) -> Column:
            @F.arrow_udf("double")
            def mean_fault_rate(*columns: pa.Array) -> pa.Array:
                return trees.probabilities(as_matrix(columns))

            return mean_fault_rate(*self.features) * weight

        return self._sum_over_passes(readings, "proba", compute_probability, add)

    def explain(self, readings: DataFrame) -> DataFrame:
        """Explode each complete reading into one row per `feature`, with its `contribution`.

        Each split on the decision path attributes the change in fault rate to its feature. A
        reading's contributions sum to its probability minus the mean fault rate of the roots.
        """

        def compute_contributions(trees: Trees, weight: float) -> Column:
            @F.arrow_udf("array<double>")
            def contributions(*columns: pa.Array) -> pa.Array:
                weighted = trees.contributions(as_matrix(columns)) * weight
                offsets = np.arange(0, weighted.size + 1, len(columns), dtype=np.int32)
                return pa.ListArray.from_arrays(offsets, weighted.T.ravel())

            return contributions(*self.features)

        def add_arrays(left: Column, right: Column) -> Column:
            return F.zip_with(left, right, lambda x, y: x + y)

        contribution_map = F.map_from_arrays(F.lit(self.features), "_credits")
        other_cols = [
            column for column in readings.columns if column not in self.features
        ]
        explained = self._sum_over_passes(
            readings, "_credits", compute_contributions, add_arrays
        )
        return explained.select(
            *other_cols, F.explode(contribution_map).alias("feature", "contribution")
        )

    def _sum_over_passes(
        self,
        readings: DataFrame,
        output_col: str,
        evaluate: Callable[[Trees, float], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        passes = self._passes()
        readings = readings.withColumn(output_col, evaluate(*next(passes)))
        for trees, weight in passes:
            # Truncate the lineage so that trees from earlier passes can be freed.
            total = combine(F.col(output_col), evaluate(trees, weight))
            readings = materialize(readings).withColumn(output_col, total)
        return readings

    def _passes(self) -> Iterator[tuple[Trees, float]]:
        """Yield batches of complete trees, each with its fraction of the forest's trees."""
        if self._whole is not None:
            yield self._whole, 1.0
            return
        max_ids = self._nodes.agg(F.max("tree_no"), F.max("node_no")).first()
        num_trees, max_tree_size = (max_id + 1 for max_id in max_ids)
        trees_per_pass = max(self._nodes_per_pass // max_tree_size, 1)
        for start in range(0, num_trees, trees_per_pass):
            batch = self._nodes.where(
                F.col("tree_no").between(start, start + trees_per_pass - 1)
            )
            trees = Trees(batch.toArrow(), self.features)
            yield trees, len(trees.roots) / num_trees


def importances(
    nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute Gini importances, normalized per tree and averaged over trees with nonzero gain."""
    normal = F.col("n_normal").cast("double")
    fault = F.col("n_fault").cast("double")
    node_stats = nodes.withColumns(
        {"size": normal + fault, "rate": fault / (normal + fault)}
    )
    edges = node_stats.where(F.col("left_no") >= 0).select(
        "tree_no",
        "feature",
        F.col("rate").alias("parent_rate"),
        F.explode(F.array("left_no", "right_no")).alias("node_no"),
    )
    # A split's gain equals this sum over its children, which unlike the difference of impurities
    # is exactly zero when the split changes nothing.
    gain = 2 * F.col("size") * F.pow(F.col("rate") - F.col("parent_rate"), 2)
    tree_gain = F.sum("gain").over(Window.partitionBy("tree_no"))
    gain_shares = (
        edges.join(
            node_stats.select("tree_no", "node_no", "size", "rate"),
            ["tree_no", "node_no"],
        )
        .groupBy("tree_no", "feature")
        .agg(F.sum(gain).alias("gain"))
        .withColumn("share", F.try_divide("gain", tree_gain))
    )
    # Each tree's shares sum to 1, so the overall sum is the number of trees with nonzero gain.
    means = [
        F.try_divide(
            F.sum(F.when(F.col("feature") == name, F.col("share"))), F.sum("share")
        )
        for name in features
    ]
    return (
        gain_shares.agg(
            F.map_from_arrays(F.lit(list(features)), F.array(means)).alias("means")
        )
        .select(F.posexplode("means").alias("feature_no", "feature", "importance"))
        .fillna(0.0, "importance")
        .select("feature", "feature_no", "importance")
    )
