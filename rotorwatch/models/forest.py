"""Distributed random forest training and scoring.

The node count of a fully grown tree increases with the training set size. A forest is therefore
always stored as a Parquet table of nodes, which scoring tasks read from the shared directory one
tree at a time.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorwatch.functions.values import is_complete
from rotorwatch.models.growth import grow_forest
from rotorwatch.models.levels import NODE_SCHEMA, add_votes
from rotorwatch.models.words import BinnedReadings
from rotorwatch.session import get_shared_dir, new_work_dir
from rotorwatch.sources.folders import Folder, resolve_path, replacing

# Stores a saved forest's feature names and number of classes.
METADATA_FILE = "forest.json"

_MAX_TREE_DEPTH = 30
# Target number of bootstrap-sampled examples per node file, summed over the file's trees.
_DRAWS_PER_FILE = 2_000_000
# A scoring task buffers about this many feature values and votes (32 MB) per pass over the trees.
_NUMBERS_PER_PASS = 4_000_000


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each child of a split has at least `min_split` / 2 examples.

    Trees grow until their leaves are pure or too small to split, or reach `max_depth` (at most 30).
    """

    trees: int = 100
    min_split: int = 100
    max_depth: int | None = None
    seed: int = 0


class Forest:
    """A fitted random forest, with its ordered feature names in `features`."""

    def __init__(self, folder: Folder, features: Sequence[str], classes: int) -> None:
        self._folder = folder
        self._classes = classes
        self.features = list(features)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        label: str = "is_fault",
        classes: int = 2,
        weight: str | None = None,
    ) -> "Forest":
        """Fit a forest on examples with no missing features.

        `label` names the zero-based class column, and `weight` an optional sample weight column.
        """
        spark = examples.sparkSession
        classes = max(classes, 2)
        max_depth = (
            _MAX_TREE_DEPTH if settings.max_depth is None else settings.max_depth
        )
        if settings.trees < 1 or not 0 <= max_depth <= _MAX_TREE_DEPTH:
            raise ValueError(
                f"a forest needs a tree, and a depth from 0 to {_MAX_TREE_DEPTH}: {settings}"
            )
        train_df = examples.select(
            F.xxhash64(*examples.columns).alias("hash"),
            F.col(label).cast("int").alias("label"),
            (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
            *(
                _clip_infinities(name).alias(f"feature_{index}")
                for index, name in enumerate(features)
            ),
        ).where(~F.col("weight").eqNullSafe(0))
        is_valid = F.col("label").between(0, classes - 1) & (F.col("weight") > 0)
        num_examples, num_valid = train_df.agg(
            F.count("*"), F.count_if(is_valid)
        ).first()
        if num_examples == 0:
            raise NoExamplesError("there are no examples to train on")
        if num_valid < num_examples:
            raise ValueError(
                f"examples need a label from 0 to {classes - 1} and a weight from 0"
            )

        nodes = grow_forest(
            train_df,
            num_examples,
            settings.trees,
            classes,
            settings.min_split,
            max_depth,
            settings.seed,
        )
        folder = Folder(spark, new_work_dir(spark, "forest"))
        num_files = min(
            math.ceil(num_examples * settings.trees / _DRAWS_PER_FILE), settings.trees
        )
        _write_trees(nodes, folder.path, num_files)
        return cls(folder, features, classes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the latest forest published at `path`."""
        folder = Folder(spark, resolve_path(spark, path, "model"))
        return cls(
            folder / "nodes", **json.loads((folder / METADATA_FILE).read_bytes())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the forest at `path`. Scoring jobs see the old model until the write completes."""
        metadata = json.dumps({"features": self.features, "classes": self._classes})
        with replacing(spark, path) as staging:
            self._copy_nodes(f"{staging}/nodes")
            (Folder(spark, staging) / METADATA_FILE).write_bytes(metadata.encode())

    def nodes(self) -> DataFrame:
        """Read the nodes of all trees using `levels.NODE_SCHEMA`."""
        return self._folder.spark.read.schema(NODE_SCHEMA).parquet(self._folder.path)

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances (decrease in Gini impurity), in feature order."""
        splits = self.nodes().where(F.col("gain") > 0)
        gains = splits.groupBy("tree_no", "feature_no").agg(F.sum("gain").alias("gain"))
        gain_fraction = F.col("gain") / F.sum("gain").over(
            Window.partitionBy("tree_no")
        )
        scores = dict(
            gains.withColumn("share", gain_fraction)
            .groupBy("feature_no")
            .sum("share")
            .collect()
        )
        total = sum(scores.values()) or 1.0
        return {
            name: scores.get(index, 0.0) / total
            for index, name in enumerate(self.features)
        }

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `proba`, the probability of class 1, which is null where a feature is missing."""
        proba = F.when(is_complete(self.features), self._probabilities()[1])
        return readings.select("*", proba.alias("proba"))

    def classify(self, readings: DataFrame, class_names: Sequence[str]) -> DataFrame:
        """Add the argmax `predicted_class` and its `class_name`, null where a feature is missing."""
        argmax = F.array_position("_probabilities", F.array_max("_probabilities")) - 1
        prediction = F.when(is_complete(self.features), argmax.cast("int"))
        return readings.withColumn("_probabilities", self._probabilities()).select(
            *readings.columns,
            prediction.alias("predicted_class"),
            F.get(F.lit(list(class_names)), prediction).alias("class_name"),
        )

    def _probabilities(self) -> Column:
        """Return an array column of each reading's leaf class probabilities, averaged over trees."""
        files = self._shared_files()
        num_features = len(self.features)
        num_classes = self._classes
        rows_per_pass = _NUMBERS_PER_PASS // (num_features + num_classes)

        def iter_tree_chunks() -> Iterator[pa.RecordBatch]:
            for file_system, path in map(FileSystem.from_uri, files):
                with pq.ParquetFile(
                    path, filesystem=file_system, buffer_size=1 << 20
                ) as file:
                    for nodes in file.iter_batches(use_threads=False):
                        starts = np.flatnonzero(
                            np.diff(nodes["tree_no"].to_numpy(), prepend=-1)
                        )
                        yield from (
                            nodes[start:end]
                            for start, end in pairwise([*starts, len(nodes)])
                        )

        def predict_batches(batches: list[pa.Array]) -> pa.Array:
            values = pa.concat_arrays(batches).flatten().to_numpy(zero_copy_only=False)
            readings = BinnedReadings(values.reshape(-1, num_features))
            votes = np.zeros((len(readings.words), num_classes))
            num_trees = 0
            for _, chunks in groupby(
                iter_tree_chunks(), lambda nodes: nodes["tree_no"][0].as_py()
            ):
                add_votes(pa.Table.from_batches(chunks), readings, votes)
                num_trees += 1
            offsets = np.arange(0, votes.size + 1, num_classes, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, votes.ravel() / num_trees)

        @F.arrow_udf("array<double>")
        def class_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= rows_per_pass:
                    yield predict_batches(buffer)
                    buffer = []
            if buffer:
                yield predict_batches(buffer)

        return class_probabilities(F.array(*map(_clip_infinities, self.features)))

    def _shared_files(self) -> list[str]:
        """Return the node file URIs, copying the files to the shared directory if stored elsewhere.

        The copy is made once and reused across loads of the same forest.
        """
        spark, folder = self._folder.spark, self._folder
        shared_dir = Folder(spark, get_shared_dir(spark))
        if not folder.uri.startswith(f"{shared_dir.uri}/"):
            cache_key = repr(sorted(folder.paths("*.parquet"))).encode()
            name = f"forest-{hashlib.sha256(cache_key).hexdigest()[:32]}"
            folder = shared_dir / name
            if not folder.exists():
                # A concurrent job may finish the same copy first.
                with suppress(FileExistsError), shared_dir.adding(name) as staging:
                    self._copy_nodes(staging)
        return [f"{folder.uri}/{name}" for name in sorted(folder.names("*.parquet"))]

    def _copy_nodes(self, path: str) -> None:
        _write_trees(self.nodes(), path, len(self._folder.names("*.parquet")))


def _clip_infinities(feature: str) -> Column:
    """Clip a feature to +/-1e300 so that midpoint split thresholds stay finite.

    Trees only compare values, so a very large finite value behaves like infinity.
    """
    return F.least(F.greatest(feature, F.lit(-1e300)), F.lit(1e300))


def _write_trees(nodes: DataFrame, path: str, num_files: int) -> None:
    """Write nodes to Parquet, keeping each tree contiguous and sorted from the root down."""
    partitioned = nodes.repartitionById(num_files, F.col("tree_no").cast("int"))
    partitioned.sortWithinPartitions("tree_no", "place").write.parquet(
        path, compression="zstd"
    )
