"""Fixtures for the text operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from pacewatch.llm.workers import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_files():
    """Skip the test unless tokenizer vocabularies are provided through ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("the vocabularies need TOKENIZER_DIR")


@pytest.fixture(scope="session")
def plain_ids(tokenizer_files):
    """Return a function that encodes text to token IDs directly, bypassing the cache."""
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
