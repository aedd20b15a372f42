"""Shared fixtures for the corpus tests. All document text is synthetic."""

import pytest
from tokenizers import Tokenizer

from genofeat.llm.queries import TOKENIZER
from genofeat.llm.tokenizing import get_tokenizer_path
from tests.llm import invented


@pytest.fixture(scope="session")
def tokenizer():
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Provide a function that returns reference token ids by encoding a whole text directly with ``tokenizers``."""
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def odd_rows():
    return invented.make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return invented.with_conflicting_columns(invented.documents(spark, odd_rows))


@pytest.fixture(scope="session")
def no_docs(spark):
    return invented.documents(spark, [])
