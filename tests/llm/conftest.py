"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from repolink.llm.corpus import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    Corpus,
    read_tokenizer_file,
)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, sample) -> Corpus:
    return Corpus(spark, sample)


@pytest.fixture(scope="session")
def texts(sample) -> dict[int, str]:
    """Return the sample corpus texts keyed by document ID."""
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def piece_model(spark) -> bytes:
    return read_tokenizer_file(spark, SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> bytes:
    return read_tokenizer_file(spark, BYTE_TOKENIZER_FILE)
