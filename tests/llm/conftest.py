"""Shared corpus and tokenizer fixtures."""

import os

import pyarrow.parquet as pq
import pytest

from hertzline.llm.queries import TOKENIZER_FILE
from hertzline.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the sf0.01 test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def stored_documents(data_dir):
    """Return the documents in the test dataset, keyed by doc_id."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def tokenizer_json():
    return read_tokenizer(TOKENIZER_FILE)
