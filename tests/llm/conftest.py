"""Shared tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
import tiktoken

from airloom.llm import corpus
from airloom.llm.vocabulary import SPLIT_PATTERN, read_ranks, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(corpus.RANKS_FILE))


@pytest.fixture(scope="session")
def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
