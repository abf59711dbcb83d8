"""Shared corpus fixtures."""

import pytest

from playlog.llm import corpus
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls in every column, empty and very long texts, duplicate IDs and rows, and conflicting column names."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(monkeypatch, split_everything):
    """Disable row-count-based broadcasts to exercise the query plans used for very large corpora."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
