"""Train and apply a separate random forest for each turbine.

Spark ML fits one model at a time, which does not scale to thousands of turbines. Here all forests
are trained on the executors in one job and kept as a distributed node table. A typical turbine is
one group. A turbine with too many examples for one task is hash-partitioned into shards, each of
which trains a subset of its trees. Examples are never duplicated, and a forest is replicated only
to score a turbine with a very large number of readings.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch import schema
from rotorwatch.models.forest import ForestSettings
from rotorwatch.models.trees import Trees, as_matrix, grow_tree
from rotorwatch.operators.joins import join_lookup
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import materialize, get_parallelism
from rotorwatch.sources.folders import resolve_path, replacing

# One turbine has far fewer examples than the fleet, so its trees must split smaller nodes.
TURBINE_FOREST_SETTINGS = ForestSettings(min_split=10)

# About a year of readings at the usual interval.
EXAMPLES_PER_SHARD = 50_000
# About 50 MB of readings per scoring group.
READINGS_PER_PART = 500_000

_TURBINE_NODE_SCHEMA = f"{TURBINE_ID} bigint, {schema.FOREST_NODES_SCHEMA}"


@dataclass(frozen=True)
class TurbineForests:
    """Per-turbine forests: all tree `nodes`, and `turbines` with their `train_examples` counts."""

    features: list[str]
    turbines: DataFrame
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = TURBINE_FOREST_SETTINGS,
        examples_per_shard: int = EXAMPLES_PER_SHARD,
    ) -> "TurbineForests":
        """Lazily fit a forest for each turbine whose complete examples include both classes.

        Each tree is trained on at most about `examples_per_shard` examples. A turbine that exceeds
        the total across its trees, five million by default, is fitted on a sample of that size.
        """
        turbines = materialize(
            examples.groupBy(TURBINE_ID).agg(
                F.count("*").alias("train_examples"),
                (F.min("is_fault") < F.max("is_fault")).alias("has_model"),
            )
        )
        num_shards = F.ceil(F.col("train_examples") / examples_per_shard)
        num_trees, min_split, max_depth, seed = astuple(settings)

        def fit_shard(rows: pa.Table) -> pa.Table:
            turbine_id, shard, stride = (
                rows[key][0].as_py() for key in (TURBINE_ID, "shard", "shards")
            )
            rows = rows.sort_by("ts")
            values = as_matrix(rows.select(features).columns)
            labels = rows["is_fault"].to_numpy()
            rng = np.random.default_rng([abs(seed), abs(turbine_id), shard])
            nodes = [
                {TURBINE_ID: turbine_id, "tree_no": tree_no, **node}
                for tree_no in range(shard, num_trees, stride)
                for node in grow_tree(
                    values, labels, features, min_split, max_depth, rng
                )
            ]
            return pa.Table.from_pylist(nodes)

        nodes = (
            join_lookup(examples, turbines.where("has_model"), [TURBINE_ID], "ts")
            .withColumns(
                {"shard": F.pmod(F.xxhash64("ts"), num_shards), "shards": num_shards}
            )
            .where(F.col("shard") < num_trees)
            .select(TURBINE_ID, "shard", "shards", "ts", *features, "is_fault")
            .repartition(get_parallelism(examples.sparkSession), TURBINE_ID, "shard")
            .groupBy(TURBINE_ID, "shard")
            .applyInArrow(fit_shard, _TURBINE_NODE_SCHEMA)
        )
        return cls(list(features), turbines, nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish all forests to `path`, storing the ordered feature names with each turbine."""
        with replacing(spark, path) as staging:
            metadata = self.turbines.withColumn("features", F.lit(self.features))
            metadata.write.parquet(f"{staging}/turbines")
            self.nodes.write.parquet(f"{staging}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TurbineForests":
        """Load the latest forests published at `path`."""
        folder = resolve_path(spark, path, "model")
        turbines = spark.read.parquet(f"{folder}/turbines")
        metadata = turbines.select("features").first()
        nodes = spark.read.schema(_TURBINE_NODE_SCHEMA).parquet(f"{folder}/nodes")
        return cls(
            metadata.features if metadata else [], turbines.drop("features"), nodes
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `proba`, which is null if the turbine has no forest or a feature is missing."""
        features = self.features

        def score_group(rows: pa.Table, nodes: pa.Table) -> pa.Table:
            proba = pa.nulls(len(rows), pa.float64())
            if len(nodes):
                values = as_matrix(rows.select(features).columns)
                proba = Trees(nodes, features).probabilities(values)
            return rows.drop_columns("part").append_column("proba", proba)

        num_parts = F.ceil(F.count("*") / READINGS_PER_PART)
        part_counts = materialize(
            readings.groupBy(TURBINE_ID).agg(num_parts.alias("parts"))
        )
        replicated_nodes = (
            join_lookup(self.nodes, part_counts, [TURBINE_ID], "tree_no")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumnRenamed(TURBINE_ID, "owner")
            .drop("parts")
        )
        scored_schema = readings.withColumn("proba", F.lit(None).cast("double")).schema
        return (
            join_lookup(readings, part_counts, [TURBINE_ID], "ts")
            .select(*readings.columns, F.pmod(F.xxhash64("ts"), "parts").alias("part"))
            .groupBy(TURBINE_ID, "part")
            .cogroup(replicated_nodes.groupBy("owner", "part"))
            .applyInArrow(score_group, scored_schema)
        )
