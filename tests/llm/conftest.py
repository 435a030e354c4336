"""Shared corpus fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """`EDGE_CASE_ROWS` plus columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(create_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_corpus(spark, [])
