"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds documents of (doc_id, text) pairs, with columns that operators use as names of their own."""

    def build(rows, source="s"):
        rows = [(i, t, source, "x", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, hash string, count int")

    return build
