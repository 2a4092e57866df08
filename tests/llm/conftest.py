"""Spark session, edge-case document and tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from taktline.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_colliding_columns


@pytest.fixture(scope="package")
def session(spark):
    """A session with three shuffle partitions and AQE coalescing disabled, so even tiny tables span multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="package")
def odd_docs(session):
    return with_colliding_columns(documents(session, EDGE_CASE_DOCS))


@pytest.fixture(scope="package")
def no_docs(session):
    return documents(session, [])


@pytest.fixture(scope="package")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "Set TOKENIZER_DIR to the folder of the tokenizer files to run this test."
        )
    return resolve_tokenizer_path()


@pytest.fixture(scope="package")
def ids_of(tokenizer_path):
    """A function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
