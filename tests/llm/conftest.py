import os

import pytest

from linkpulse.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_tokenizer()


@pytest.fixture
def documents(spark):
    """Builds a table of documents with extra columns whose names the operators use themselves."""
    def build(texts):
        rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, spans string, score double").repartition(3)
    return build
