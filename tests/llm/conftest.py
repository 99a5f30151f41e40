"""Fixtures for the `TokenEncoder` wrapper and its underlying tokenizer."""

import pytest
from tokenizers import Tokenizer

from rollmatch.llm.tokenizer import TokenEncoder


@pytest.fixture(scope="session")
def encoder():
    return TokenEncoder()


@pytest.fixture(scope="session")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
