"""Small tables for the tests of operators on texts and vectors."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, source) rows, with further columns whose names could clash."""
    def build(rows):
        rows = [(*row, None)[:3] for row in rows]
        return spark.createDataFrame([(i, t, s, "x", -1, "y") for i, t, s in rows], "doc_id long, text string, source string, score string, size int, component string")
    return build


@pytest.fixture(scope="session")
def tokenizer_json():
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
