"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from matwarden.llm.vocabulary import DEFAULT_TOKENIZER_FILE, TokenizerFile


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile(
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE).read_text("utf-8")
    )


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a function that encodes a whole text to token IDs with the reference tokenizer."""
    reference_tokenizer = tokenizer.load()
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def corpus():
    """Return the folder with the sample ``documents``, ``pages`` and ``embeddings`` tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
