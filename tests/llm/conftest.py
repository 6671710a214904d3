"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "group",
    "holder",
    "pattern",
    "bucket",
    "kept",
    "score",
    "document",
)


@pytest.fixture
def documents_of(spark):
    """Return a factory for three-partition document tables; ``doc_id`` defaults to 0, 1, ..."""

    def build(texts, **columns):
        columns = {"doc_id": range(len(texts)), "text": texts, **columns}
        arrays = {
            name: pa.array(values, pa.int64() if name == "doc_id" else pa.string())
            for name, values in columns.items()
        }
        extras = dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(texts), pa.string())
        )
        return spark.createDataFrame(pa.table(arrays | extras)).coalesce(3)

    return build


@pytest.fixture(scope="session")
def tokenizer_path():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))
