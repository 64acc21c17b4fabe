"""Builders for small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts to a table of documents with ids 0, 1, ..."""
    def build(texts, schema="doc_id long, text string"):
        return spark.createDataFrame(list(enumerate(texts)), schema)

    return build
