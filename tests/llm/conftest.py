"""Edge-case input fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import EDGE_CASE_ROWS, documents, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
