import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def texts(spark):
    """A table of ``doc_id, text`` and a clashing extra column from a list of texts."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, shard string")
    return make
