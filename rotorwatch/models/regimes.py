"""Cluster readings into operating regimes, such as idle, partial load and full load."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.models.scaling import standardize
from rotorwatch.session import materialize


def assign_regimes(
    readings: DataFrame, features: Sequence[str], num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Replace `features` with `regime`, the k-means cluster of their standardized values.

    Regimes are numbered from 0 in ascending order of the first feature's mean.
    """
    readings = materialize(readings)
    if readings.isEmpty():
        return readings.withColumn("regime", F.lit(None).cast("int")).drop(*features)

    assembler = VectorAssembler(inputCols=list(features), outputCol="_point")
    assembled = assembler.transform(standardize(readings, features))
    k_means = KMeans(
        k=num_regimes,
        featuresCol="_point",
        predictionCol="regime",
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    clustered = k_means.fit(assembled).transform(assembled)
    means = dict(clustered.groupBy("regime").avg(features[0]).collect())
    sorted_clusters = F.lit(
        sorted(means, key=lambda cluster: (means[cluster], cluster))
    )
    rank = F.array_position(sorted_clusters, F.col("regime")) - 1
    return clustered.withColumn("regime", rank.cast("int")).drop("_point", *features)
