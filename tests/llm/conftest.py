import pytest

from firmrisk.llm.corpus import resolve_vocabulary_path
from firmrisk.llm.queries import PIECE_VOCABULARY, WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def pieces_path():
    return resolve_vocabulary_path(PIECE_VOCABULARY)
