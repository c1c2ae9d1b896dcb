"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hazemart.llm.tokenizer import DEFAULT_TOKENIZER_FILE, SharedTokenizer


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_tokenizer(tokenizer_folder) -> Tokenizer:
    """The unmodified ``tokenizers`` tokenizer, used as the reference implementation."""
    return Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER_FILE))


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_folder) -> SharedTokenizer:
    return SharedTokenizer.load(spark)
