import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus():
    """A folder with 1,000 realistic documents and their labels."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """A mapping from document ID to text for the sample corpus."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
