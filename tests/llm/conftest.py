"""Table and vocabulary fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_COLUMNS, EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="session")
def vocabulary_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the vocabulary files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def documents(spark):
    """Return a function that builds a DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )


@pytest.fixture
def odd_documents(spark):
    return with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_COLUMNS)
    )


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT_COLUMNS)
