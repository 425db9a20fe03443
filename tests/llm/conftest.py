from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, taken string"


@pytest.fixture
def documents(spark):
    """Builds a documents table with an extra column from (doc_id, text) pairs."""
    def build(*rows):
        return spark.createDataFrame(
            [(i, t, "en", None if i is None else f"s{i % 3}", None if t is None else len(t), "x")
             for i, t in rows], DOCS)
    return build


@pytest.fixture
def labels(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")
