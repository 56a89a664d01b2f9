"""Feature scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert features to z-scores using the sample standard deviation; constants become 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_samp(name)) for name in features)
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        }
    )
