"""An interpretable logistic regression baseline for fault prediction."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.models.scaling import standardize
from rotorwatch.session import materialize, create_small_dataframe

# L2 regularization strength: loss = mean log loss + PENALTY * sum of squared feature coefficients.
PENALTY = 0.005


def compute_odds_ratios(
    examples: DataFrame, features: Sequence[str], penalty: float = PENALTY
) -> DataFrame:
    """Return the fault odds ratio for an increase of one standard deviation in each feature.

    The last `term` is the intercept. The result is empty unless both classes are present.
    """
    examples = materialize(examples.select(*features, "is_fault"))
    num_examples, num_faults = examples.agg(
        F.count("*"), F.count_if(F.col("is_fault") == 1)
    ).first()
    rows = []
    if 0 < num_faults < num_examples:
        assembler = VectorAssembler(inputCols=list(features), outputCol="_terms")
        # Spark's L2 penalty is `regParam` / 2 times the sum of squared coefficients.
        model = LogisticRegression(
            featuresCol="_terms",
            labelCol="is_fault",
            regParam=2 * penalty,
            standardization=False,
            maxIter=200,
            tol=1e-14,
        ).fit(assembler.transform(standardize(examples, features)))
        coefficients = zip(
            [*features, "intercept"], [*model.coefficients, model.intercept]
        )
        rows = [
            (term, math.exp(coefficient), num_examples)
            for term, coefficient in coefficients
        ]
    schema = "term string, odds_ratio double, examples bigint"
    return create_small_dataframe(examples.sparkSession, rows, schema)
