"""The session and the folder of test tables, and a small table with odd rows."""

from __future__ import annotations

import pytest

from tests.conftest import folder, scratch, sf001, spark

__all__ = ["folder", "scratch", "sf001", "spark"]


@pytest.fixture
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty texts, repeated rows and columns with clashing names."""
    rows = [
        (1, "the quick brown fox jumps over the lazy dog near the river", "en", "a", 1),
        (1, "the quick brown fox jumps over the lazy dog near the river", "en", "a", 1),
        (2, None, "en", "a", 2),
        (3, "", None, None, None),
        (None, "der schnelle braune fuchs springt über den faulen hund", "de", "b", 3),
        (4, "12 34 !!", "de", "b", 4),
        (5, "word " * 30_000, "en", None, 5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _bucket int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
