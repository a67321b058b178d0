"""Shared tokenizer fixtures for the corpus tests."""

import pytest

from kithgraph.llm import jobs
from kithgraph.llm.vocabulary import load_vocabulary, tokenizer_path


@pytest.fixture(scope="session")
def piece_vocabulary():
    return load_vocabulary(tokenizer_path(jobs.PIECE_TOKENIZER))


@pytest.fixture(scope="session")
def byte_vocabulary():
    return load_vocabulary(tokenizer_path(jobs.BYTE_TOKENIZER))
