"""Shared fixture for loading public tokenizers."""

import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from wearcast.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def tokenizers():
    """Return a cached loader that maps a filename to its ``Vocabulary`` and reference ``tokenizers.Tokenizer``."""

    @cache
    def load_tokenizer(filename: str) -> tuple[Vocabulary, Tokenizer]:
        return Vocabulary.load(filename), Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], filename)
        )

    return load_tokenizer
