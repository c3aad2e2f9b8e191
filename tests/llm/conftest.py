"""Shared document fixtures for the corpus operator tests."""

import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
