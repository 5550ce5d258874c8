"""Shared fixtures for the LLM corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from holdfast.llm.queries import TOKENIZER_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    """Load the reference Hugging Face tokenizer from the same file as the vocabulary."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
